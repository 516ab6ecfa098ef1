"""Reference DuckDB SQL for the expected results of the student queries. Each constant is named after its query."""


def _rolling_age_sql(kind: str) -> str:
    return f"""
    WITH so_far AS (
        SELECT seq, classes, {kind}(age) OVER earlier AS age, min(seq) OVER earlier AS first_seq
        FROM students WINDOW earlier AS (PARTITION BY classes ORDER BY seq)
    ), donors AS (
        SELECT seq, '{kind}' AS variant, age, first_seq AS donor FROM so_far
        UNION ALL
        SELECT seq, '{kind}_by', age, holder FROM so_far
        JOIN (SELECT classes, age, min(seq) AS holder FROM students GROUP BY ALL) USING (classes, age)
    )
    SELECT d.seq, variant, student_name, d.age, classes, grade FROM donors AS d JOIN students AS s ON s.seq = d.donor
    """


ROLLING_MAX_AGE = _rolling_age_sql("max")

ROLLING_MIN_AGE = _rolling_age_sql("min")

ROLLING_PAIRWISE_AVERAGE = """
SELECT seq, CASE WHEN len(grades) = 1 THEN student_name END AS student_name,
       CASE WHEN len(grades) = 1 THEN age ELSE 0 END AS age, classes,
       list_reduce(grades, lambda so_far, next: (so_far + next) / 2) AS grade
FROM (SELECT *, list(grade) OVER (PARTITION BY classes ORDER BY seq) AS grades FROM students)
"""
