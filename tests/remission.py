"""Textbook survival dataset: leukaemia remission times in weeks, with '+' for censored (Freireich et al. 1963)."""

_WEEKS = {
    0: "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+",
    1: "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23",
}

REMISSION = [
    (placebo, int(week.rstrip("+")), int("+" not in week))
    for placebo, weeks in _WEEKS.items()
    for week in weeks.split()
]
REMISSION_SCHEMA = "arm int, time_days int, event int"
