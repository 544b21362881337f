"""Resolve the date text of scraped reviews into dates.

Rules, first match wins; ``n`` is the first run of digits anywhere in the text:

* ``<digits> week(s) ago`` (case-sensitive, anywhere) gives the reference date minus 7n days;
* ``<digits> day(s) ago`` gives the reference date minus n days;
* text containing ``dddd-dd-dd`` is read whole as ``yyyy-MM-dd``;
* other text is read whole as ``d MMM yyyy`` (one- or two-digit day, English
  three-letter month with a capital first letter).

Everything else (hours, months, "a week ago", invalid calendar dates) is null.
Every branch is date-typed and uses ``try_`` parsing, so ANSI mode stays on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

REFERENCE_DATE = "2024-08-03"
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# Days are counted in 32-bit integers; offsets that overflow them give null.
_MAX_DAYS = 2**31 - 1


def resolve_date(c: Column | str, reference_date: str | _dt.date = REFERENCE_DATE) -> Column:
    text = F.col(c) if isinstance(c, str) else c
    ref = F.lit(str(reference_date)).cast("date")
    n = F.regexp_extract(text, "(\\d+)", 1).try_cast("bigint")

    def minus_days(factor: int) -> Column:
        return F.when(n <= _MAX_DAYS // factor, F.date_sub(ref, (n * factor).cast("int")))

    return (
        F.when(text.rlike("\\d+\\s+weeks?\\s+ago"), minus_days(7))
        .when(text.rlike("\\d+\\s+days?\\s+ago"), minus_days(1))
        .when(
            text.rlike("\\d{4}-\\d{2}-\\d{2}"),
            F.when(text.rlike("^\\d{4}-\\d{2}-\\d{2}\\z"), F.try_to_date(text, "yyyy-MM-dd")),
        )
        .when(
            text.rlike(f"^\\d{{1,2}} ({MONTHS}) \\d{{4}}\\z"),
            F.try_to_date(text, "d MMM yyyy"),
        )
        .otherwise(F.lit(None).cast("date"))
    )


def format_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text; null stays null."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd")
