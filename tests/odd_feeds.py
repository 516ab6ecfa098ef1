"""Small edge-case feeds: skewed keys, nulls, duplicates, ties, timestamps on window boundaries, and late rows.

All data, including the malformed lines and the IP addresses, is synthetic.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

MIDNIGHT_EPOCH_S = 1710201600

MALFORMED_CLICK_LINES = [
    "",
    "   ",
    "\t",
    "user_id,item_id,category_id,behavior,epoch_s",
    "1,2,3,pv",
    "1,2,3,pv,",
    ",,,,",
    "1;2;3;pv;{t}",
    " 1,2,3,pv,{t}",
    "\ufeff1,2,3,pv,{t}",
    '"1",2,3,pv,{t}',
    "1.0,2,3,pv,{t}",
    "\u0661,2,3,pv,{t}",
    "9223372036854775808,2,3,pv,{t}",
    "1,2,2147483648,pv,{t}",
    "1,2,3,pv,{t}000",
    "1,2,3,pv,+{t}",
    "1,2,3,pv,{t}\n",
    "1,2,3,pv,{t}\u2028",
]
UNUSUAL_CLICK_LINES = [
    "+7,002,-3,pv,{t}",
    "0000000000000000000000007,2,3,pv,{t},more,fields",
    "-9223372036854775808,2,-2147483648,pv,{t},",
    "1,2,3,,{t}",
    '1,2,3,"pv",{t}',
    "1,2,3,pv,0",
]
MALFORMED_LOG_LINES = [
    "",
    "        ",
    "10.0.0.1 - - {t} +0000 GET",
    "10.0.0.1 - - {t} +0000 GET ",
    "10.0.0.1 - - {t} +0000 GET  /a",
    "10.0.0.1  - - {t} +0000 GET /a",
    "10.0.0.1\t-\t-\t{t}\t+0000\tGET\t/a",
    *[
        f"10.0.0.1 - - {time} +0000 GET /a"
        for time in (
            "30/02/2024:10:00:00",
            "29/02/2023:10:00:00",
            "00/03/2024:10:00:00",
            "11/13/2024:10:00:00",
            "11/03/2024:24:00:00",
            "11/03/2024:23:59:60",
            "11/Mar/2024:10:00:00",
            "1/03/2024:10:00:00",
            "11/03/2024:10:00:00\n",
        )
    ],
]
URLS = [
    "/",
    "/a",
    "/a/",
    "/a/b?c=/d",
    "/b",
    "/c",
    "/d",
    "/\uff5e",
    "/\U0001f600",
    "?x=/y",
    "plain",
    "//",
]
URLS += ["/s.css", "/s.js", "/s.png", "/s.ico", "/s.css?v=1", "/s.CSS", "/s.json"]
USER_IDS = [-1, 1, 2, 3, 4, 5, 6, 1386072, 3000800, 2**63 - 1]
WORDS = [
    "the",
    "",
    "The",
    "a",
    "b\tc",
    "\xe9",
    "e\u0301",
    "\xa0",
    "\U0001f600",
    "scala",
    "Scala",
    "xscala",
]

# Boundary cases appended to the end of their feeds: exactly at the jobs' thresholds and one unit on either side.
BOUNDARY_EPOCH_S = MIDNIGHT_EPOCH_S + 60 * 86_400
BOUNDARY_CLICKS = [
    *[
        (31 + n, 1, 1, "pv", BOUNDARY_EPOCH_S + offset_s)
        for n, offset_s in enumerate([-7 * 86_400, -6 * 86_400, 0, -1, 1, -2])
    ],
    *[(40, 2, 1, behavior, BOUNDARY_EPOCH_S + 5) for behavior in ("buy", "cart", "pv")],
]
BOUNDARY_CAMPAIGN_EVENTS = [
    *[
        (50, "CLICK", "edge", BOUNDARY_EPOCH_S * 1000 + offset_ms)
        for offset_ms in (198, -1, 199, -2)
    ],
    *[
        (51, behavior, "edge", BOUNDARY_EPOCH_S * 1000)
        for behavior in ("UNINSTALL", "INSTALL", "DOWNLOAD", "CLICK")
    ],
    *[
        (51, "INSTALL", "edge", BOUNDARY_EPOCH_S * 1000 + offset_ms)
        for offset_ms in (3_600_000, 3_600_001)
    ],
]


class _FeedGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values: Sequence[Any], null_rate: float = 0.04) -> Any:
        """Return a random value, or None at ``null_rate``, skewed to the first value in over a third of calls."""
        draw = self.random.random()
        return (
            None
            if draw < null_rate
            else values[0] if draw < 0.4 else self.random.choice(values)
        )

    def times(
        self, count: int, start: int, steps: Sequence[int], delays: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (arrival time, event time) pairs. Arrival time never decreases; event time often lags behind it."""
        arrival_time = start
        for _ in range(count):
            arrival_time += self.random.choice(steps)
            yield arrival_time, arrival_time - (
                self.random.choice(delays) if self.random.random() < 0.3 else 0
            )

    def feed(
        self, times: Iterator[tuple[int, int]], make_row: Callable[[int, int], tuple]
    ) -> list[tuple]:
        """Build one row per (arrival time, event time) pair, occasionally duplicating an earlier row."""
        rows: list[tuple] = []
        for arrival_time, event_time in times:
            rows.append(make_row(arrival_time, event_time))
            if self.random.random() < 0.08:
                rows.append(self.random.choice([rows[-1], self.random.choice(rows)]))
        return rows

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        seq, numbered_rows = -1000, []
        for row in rows:
            seq += self.random.choice([1, 1, 7, 1000])
            numbered_rows.append((seq, *row))
        return numbered_rows

    def mixed_in(self, rows: list[tuple], extra_rows: list[tuple]) -> list[tuple]:
        for row in extra_rows:
            rows.insert(self.random.randrange(len(rows)), row)
        return rows

    def click(self, event_time: int, null_rate: float) -> tuple:
        behavior = self.pick(
            ["pv", "pv", "pv", "buy", "buy", "cart", "fav", "PV", ""], null_rate
        )
        user = self.pick(USER_IDS, null_rate)
        item = self.pick(range(1, 10), null_rate)
        category = self.pick([1, 2, 3], null_rate)
        return user, item, category, behavior, self.pick([event_time], null_rate)

    def user_behavior(self) -> list[tuple]:
        steps = [0, 0, 1, 1, 59, 60, 299, 300, 600, 601] * 12 + [86_400]
        times = self.times(
            500, MIDNIGHT_EPOCH_S - 3 * 86_400, steps, [1, 300, 301, 3600, 3601, 90_000]
        )
        rows = self.feed(
            times,
            lambda arrival_time, event_time: (
                *self.click(event_time, 0.04),
                _to_datetime(arrival_time, 999),
            ),
        )
        near_epoch_rows = [
            (1, 1, 1, "pv", event_time, rows[0][-1]) for event_time in (-1, 0, 3600)
        ]
        boundary_rows = [
            (*click, _to_datetime(BOUNDARY_EPOCH_S, 0)) for click in BOUNDARY_CLICKS
        ]
        return self.numbered(self.mixed_in(rows, near_epoch_rows) + boundary_rows)

    def behavior_lines(self, history: list[tuple]) -> list[tuple]:
        history = history[: -len(BOUNDARY_CLICKS)]
        start = max(row[5] or 0 for row in history) // 300 * 300
        times = self.times(
            400, start, [0, 0, 0, 1, 29, 30, 60, 150], [1, 299, 300, 301, 3600, 3601]
        )
        rows = self.feed(
            times,
            lambda _, event_time: (",".join(map(str, self.click(event_time, 0))),),
        )
        replayed_lines = [
            f"{user},{item},9,{behavior},{event_time}"
            for _, user, item, _, behavior, event_time, _ in history[-30:]
        ]
        extra_rows = [
            (line.format(t=start),)
            for line in MALFORMED_CLICK_LINES + UNUSUAL_CLICK_LINES + replayed_lines
        ]
        boundary_rows = [(",".join(map(str, click)),) for click in BOUNDARY_CLICKS]
        return self.numbered(
            [
                ("clicks.csv", *row)
                for row in self.mixed_in(rows, extra_rows) + boundary_rows
            ]
        )

    def access_log(self) -> list[tuple]:
        def make_request(_: int, event_time: int) -> tuple:
            ip = self.pick(["10.0.0.1", "10.0.0.2", "::1", ""], 0)
            method = self.pick(["GET"] * 8 + ["POST", "get"], 0)
            return (
                f"{ip} - - {_format_log_time(event_time)} +0800 {method} {self.pick(URLS, 0)}{self.pick(['', ' HTTP/1.1'], 0)}",
            )

        steps = [0, 0, 1, 1, 1, 2, 5] * 20 + [600, 601]
        delays = [1, 2, 4, 5, 6, 7, 11, 600, 605, 606, 611]
        rows = self.feed(
            self.times(500, MIDNIGHT_EPOCH_S - 400, steps, delays), make_request
        )
        extra_rows = [
            (line.format(t=_format_log_time(MIDNIGHT_EPOCH_S + 86_400)),)
            for line in MALFORMED_LOG_LINES
        ]
        extra_rows.append(("10.0.0.9 ann - 29/02/2000:00:00:00 +0000 GET /island",))
        boundary_rows = [
            (
                f"10.0.0.8 - - {_format_log_time(BOUNDARY_EPOCH_S + offset_s)} +0000 GET /{offset_s}",
            )
            for offset_s in (0, 600, 1201)
        ]
        return self.numbered(self.mixed_in(rows, extra_rows) + boundary_rows)

    def marketing_events(self) -> list[tuple]:
        def make_event(_: int, event_time: int) -> tuple:
            behavior = self.pick(
                ["CLICK", "DOWNLOAD", "INSTALL", "INSTALL", "UNINSTALL", "click"]
            )
            return (
                self.pick(range(25)),
                behavior,
                self.pick(["store", "Store", "", "a\r\nb"]),
                self.pick([event_time]),
            )

        steps = [0, 1, 198, 199, 4602, 5000] * 12 + [3_600_000]
        delays = [1, 199, 200, 5000, 3_600_000, 3_700_000]
        return self.numbered(
            self.feed(
                self.times(300, MIDNIGHT_EPOCH_S * 1000, steps, delays), make_event
            )
            + BOUNDARY_CAMPAIGN_EVENTS
        )

    def sensor_readings(self) -> list[tuple]:
        def make_reading(arrival_time: int, event_time: int) -> tuple:
            temperature = self.pick(
                [
                    round(self.random.uniform(15, 25), 1),
                    10.0,
                    20.0,
                    30.5,
                    math.nan,
                    -math.inf,
                ]
            )
            sensor = self.pick(
                ["probe_1", "probe_2", "PROBE_2", "", f"brief_{arrival_time // 400}"]
            )
            return (
                sensor,
                self.pick([event_time]),
                temperature,
                _to_datetime(arrival_time, self.pick([0, 1], 0)),
            )

        steps = [0, 0, 1, 1, 2, 5] * 15 + [60, 61, 600]
        delays = [1, 2, 3, 12, 61, 62, 66, 67, 72, 700]
        boundary_offsets = [(0, 0, 0), (60, 600, 0), (121, 1200, 1)]
        boundary_rows = [
            (
                "edge",
                BOUNDARY_EPOCH_S + event_s,
                1.0,
                _to_datetime(BOUNDARY_EPOCH_S + arrival_s, micros),
            )
            for event_s, arrival_s, micros in boundary_offsets
        ]
        return self.numbered(
            self.feed(self.times(500, MIDNIGHT_EPOCH_S, steps, delays), make_reading)
            + boundary_rows
        )

    def sensor_messages(self) -> list[tuple]:
        payloads = [
            b"p,1,-2.5",
            b"p,1,+3,more",
            "\xe9 ,0000000001,07".encode(),
            b"",
            b"p,1",
            b",1,2",
            b"p,1,NaN",
        ]
        payloads += [
            b"p,1,2.",
            b"p,1,2C",
            b"p,1710201600000,2",
            b"\xff\xfe,1,2",
            b"p,1,2,\xc3",
        ]
        offsets = self.times(300, 2**32 - 100, [1, 1, 1, 1, 2, 5000], [0])

        def make_message(offset: int, _: int) -> tuple:
            topic = self.pick(["sensor", "sensor", "Sensor"], 0)
            return (
                offset,
                topic,
                self.pick([0, 0, 1], 0),
                self.pick([b"k"]),
                self.pick(payloads),
                _to_datetime(MIDNIGHT_EPOCH_S, 0),
            )

        return self.feed(offsets, make_message)

    def students(self) -> list[tuple]:
        def make_student(student_no: int, _: int) -> tuple:
            name = self.pick([f"student {student_no}", "", " "])
            grade = self.random.choice([0.0, 33.3, 80.0, 100.0])
            return (
                name,
                self.random.randrange(40),
                self.pick([1, 2, 3, -4, 100 + student_no], 0),
                grade,
            )

        non_finite_rows = [("x", 20, 2, math.nan), ("y", 20, 3, math.inf)]
        return self.numbered(
            self.mixed_in(
                self.feed(self.times(200, 0, [1], [0]), make_student), non_finite_rows
            )
        )

    def text_lines(self) -> list[tuple]:
        rows = [
            (" ".join(self.pick(WORDS, 0) for _ in range(self.random.randrange(8))),)
            for _ in range(120)
        ]
        return self.numbered(
            self.mixed_in(rows, [("   ",), ("scala ",), (" ".join(["the"] * 300),)])
        )

    def ad_click_log(self, history: list[tuple]) -> list[tuple]:
        def make_click(_: int, event_time: int) -> tuple:
            return (
                self.pick(USER_IDS),
                self.pick(range(1, 12)),
                self.pick(["north", "North", ""]),
                None,
                self.pick([event_time]),
            )

        rows = self.feed(
            self.times(100, MIDNIGHT_EPOCH_S - 3 * 86_400, [0, 300, 7200], [1, 90_000]),
            make_click,
        )
        for user, count, start in ((20, 100, 1000), (21, 101, 1000), (22, 330, -20)):
            rows = self.mixed_in(
                rows,
                [
                    (user, 1, "south", "c", MIDNIGHT_EPOCH_S + start + n // 7)
                    for n in range(count)
                ],
            )
        purchases = [row for row in history if row[4] == "buy" and row[5] is not None][
            :12
        ]
        lead_times = [0, -1, 86_400, 86_401] * 3
        clicks_near_purchases = [
            (row[1], row[2], "east", "c", row[5] - lead_time)
            for row, lead_time in zip(purchases, lead_times)
        ]
        return self.mixed_in(rows, clicks_near_purchases)

    def login_log(self) -> list[tuple]:
        def make_attempt(_: int, event_time: int) -> tuple:
            outcome = self.pick(["fail", "fail", "success", "FAIL"])
            return (
                self.pick([1, 2, 3]),
                self.pick(["10.0.0.1", ""]),
                outcome,
                self.pick([event_time]),
            )

        rows = self.feed(
            self.times(300, MIDNIGHT_EPOCH_S, [0, 0, 1, 1, 2, 3], [1, 2, 3, 120, 200]),
            make_attempt,
        )
        linked_users = self.random.sample(range(100, 140), 40)
        shared_ip_rows = [
            (user, f"10.1.0.{n + ip_offset}", "success", None)
            for n, user in enumerate(linked_users)
            for ip_offset in (0, 1)
        ]
        return self.numbered(
            self.mixed_in(
                rows,
                [*shared_ip_rows, (7, "10.2.0.1", "success", 0), (8, "", "success", 0)],
            )
        )

    def order_log(self) -> list[tuple]:
        rows = []
        for order_id in range(120):
            created_at = MIDNIGHT_EPOCH_S + 30 * order_id
            for event_type in self.random.choice(
                [
                    ["create"],
                    ["pay"],
                    ["create", "pay"],
                    ["create", "pay", "pay", "PAY"],
                ]
            ):
                event_time = created_at + (
                    0
                    if event_type == "create"
                    else self.random.choice([-1, 0, 1, 900, 901, 2000])
                )
                rows.append(
                    (
                        self.pick([order_id]),
                        event_type,
                        self.pick(["0000", f"tx{order_id}", ""]),
                        self.pick([event_time]),
                    )
                )
        rows.sort(
            key=lambda row: (row[3] or MIDNIGHT_EPOCH_S)
            + self.random.choice([0, 0, 0, 2500])
        )
        return self.mixed_in(rows, rows[:15])

    def receipt_log(self, orders: list[tuple]) -> list[tuple]:
        rows = [
            (
                tx_id,
                self.pick(["card", "wallet"]),
                event_time
                and event_time + self.random.choice([-6, -5, 0, 1, 5, 6, 30]),
            )
            for _, event_type, tx_id, event_time in orders
            if event_type == "pay"
        ]
        self.random.shuffle(rows)
        return self.mixed_in(rows, rows[:15])


def _to_datetime(epoch_s: int, microseconds: int) -> datetime:
    return datetime.fromtimestamp(epoch_s, UTC) + timedelta(microseconds=microseconds)


def _format_log_time(epoch_s: int) -> str:
    return _to_datetime(epoch_s, 0).strftime("%d/%m/%Y:%H:%M:%S")


def generate_edge_case_feeds(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the rows of every feed in arrival order, keyed by feed name."""
    generator = _FeedGenerator(seed)
    history = generator.user_behavior()
    orders = generator.order_log()
    return {
        "user_behavior": history,
        "behavior_lines": generator.behavior_lines(history),
        "access_log": generator.access_log(),
        "marketing_events": generator.marketing_events(),
        "sensor_readings": generator.sensor_readings(),
        "sensor_messages": generator.sensor_messages(),
        "students": generator.students(),
        "text_lines": generator.text_lines(),
        "ad_click_log": generator.ad_click_log(history),
        "login_log": generator.login_log(),
        "order_log": orders,
        "receipt_log": generator.receipt_log(orders),
    }
