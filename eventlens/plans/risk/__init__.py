"""Detection of suspicious logins, unpaid orders and unmatched payments."""
