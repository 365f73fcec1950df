"""Building blocks of the DuckDB reference queries that the tests compare jobs against.

Each reference query is a top-level ``*_SQL`` constant next to its job. They read the raw
tables by name and restate each job's rules in plain SQL.
"""

from __future__ import annotations


def ratio_units(num: str, den: str, digits: int) -> str:
    scale = 10 ** digits
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((abs(CAST({num} AS BIGINT)) * {2 * scale}"
            f" + ({den})) // (2 * ({den}))) END)")


def ratio_round(num: str, den: str, digits: int) -> str:
    return f"(CAST({ratio_units(num, den, digits)} AS DOUBLE) / {10 ** digits})"


def pct_units(c: str, n: str, digits: int = 1) -> str:
    return f"coalesce({ratio_units(f'100 * ({c})', n, digits)}, 0)"


def pct(c: str, n: str, digits: int = 1) -> str:
    return f"(CAST({pct_units(c, n, digits)} AS DOUBLE) / {10 ** digits})"


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS BIGINT)"


def mean_from_cents(sum_cents: str, n: str, digits: int) -> str:
    shift = 10 ** (2 - digits)
    return f"(CAST({ratio_units(sum_cents, f'({n}) * {shift}', 0)} AS DOUBLE) / {10 ** digits})"


def fiscal_year(d: str) -> str:
    return f"CAST(year({d}) + CASE WHEN month({d}) >= 8 THEN 1 ELSE 0 END AS INTEGER)"


def fiscal_quarter(d: str) -> str:
    return f"CAST((month({d}) + 4) % 12 // 3 + 1 AS INTEGER)"


def has_text(t: str) -> str:
    return f"coalesce(regexp_matches({t}, '\\S'), false)"


LABEL = ("CASE WHEN nps_score >= 9 THEN 'promoter' WHEN nps_score >= 7 THEN 'passive' "
         "ELSE 'detractor' END")

VALID = f"""valid AS (
  SELECT *, {LABEL} AS nps_score_label,
         {fiscal_year('nps_submitted_date')} AS fiscal_year,
         {fiscal_quarter('nps_submitted_date')} AS fiscal_quarter,
         {has_text('nps_comment')} AS has_comment,
         coalesce(bought_hammer_total, 0) + coalesce(sold_hammer_total, 0) AS account_value
  FROM (SELECT DISTINCT ON (response_id) * FROM survey_responses
        WHERE nps_score BETWEEN 0 AND 10 ORDER BY response_id)
)"""

CURRENT_LOTS = """current_lots AS (
  SELECT * REPLACE (lower(regexp_replace(industry, '^\\s+|\\s+$', '', 'g')) AS industry)
  FROM (SELECT DISTINCT ON (lot_id) * FROM lots ORDER BY lot_id, loaded_at DESC)
)"""

SOLD = CURRENT_LOTS + """,
sold AS (SELECT * FROM current_lots WHERE status = 'sold')"""

WEEK_DAYS = """week_rows AS (
  SELECT DISTINCT ON (fiscal_year, fiscal_week) fiscal_year, fiscal_week, week_start
  FROM week_goals ORDER BY fiscal_year, fiscal_week
),
week_spans AS (
  SELECT *, lead(week_start) OVER (ORDER BY week_start, fiscal_year, fiscal_week) AS next_start
  FROM week_rows
),
week_days AS (
  SELECT CAST(unnest(generate_series(week_start,
           coalesce(next_start - INTERVAL 1 DAY, week_start), INTERVAL 1 DAY)) AS DATE) AS day,
         fiscal_year, fiscal_week
  FROM week_spans WHERE next_start IS NULL OR next_start > week_start
),
last_week AS (SELECT max(week_start) AS last_start FROM week_goals)"""


def week_of(d: str) -> str:
    """Join condition text placing date ``d`` in week_days ``wd``."""
    return (f"wd.day = CASE WHEN {d} > (SELECT last_start FROM last_week) "
            f"THEN (SELECT last_start FROM last_week) ELSE {d} END")


CLEAN_BIDS = """clean_bids AS (
  SELECT * REPLACE (lower(regexp_replace(bid_type, '^\\s+|\\s+$', '', 'g')) AS bid_type)
  FROM (SELECT DISTINCT ON (bid_id) * FROM lot_bids ORDER BY bid_id)
)"""


def normal_tail(z: str) -> str:
    """P(Z > |z|) by Hart's approximation, as SQL text."""
    from lotpulse.functions.stats import HART_DENOMINATOR, HART_NUMERATOR, HART_SWITCH, SQRT_2PI
    a = f"abs({z})"

    def horner(cs):
        acc = repr(cs[0])
        for c in cs[1:]:
            acc = f"({acc}) * {a} + {c!r}"
        return acc
    frac = f"({a} + 0.65)"
    for k in (4, 3, 2, 1):
        frac = f"({a} + {k}.0 / {frac})"
    e = f"exp(-{a} * {a} / 2)"
    return (f"(CASE WHEN {a} > 37 THEN 0.0 WHEN {a} < {HART_SWITCH} "
            f"THEN {e} * ({horner(HART_NUMERATOR)}) / ({horner(HART_DENOMINATOR)}) "
            f"ELSE {e} / {frac} / {SQRT_2PI} END)")


def two_sided_p(z: str) -> str:
    return f"(CASE WHEN {z} IS NOT NULL THEN least(1.0, 2 * {normal_tail(z)}) END)"


def upper_tail(z: str) -> str:
    return f"(CASE WHEN {z} >= 0 THEN {normal_tail(z)} ELSE 1 - {normal_tail(z)} END)"


def pooled_z(da: str, na: str, db: str, nb: str) -> str:
    p = f"(({da}) + ({db})) / CAST(({na}) + ({nb}) AS DOUBLE)"
    se = f"sqrt({p} * (1 - {p}) * (1.0 / ({na}) + 1.0 / ({nb})))"
    return (f"(CASE WHEN ({na}) > 0 AND ({nb}) > 0 THEN CASE WHEN {se} > 0 THEN "
            f"(({da}) / CAST({na} AS DOUBLE) - ({db}) / CAST({nb} AS DOUBLE)) / {se} ELSE 0.0 END END)")


def chi2_tail(x: str, dof: str) -> str:
    even = (f"exp(-({x}) / 2) * list_sum(list_transform(range(0, CAST({dof} // 2 AS BIGINT)), "
            f"lambda i: exp(i * ln(({x}) / 2) - lgamma(i + 1))))")
    odd = (f"2 * {normal_tail(f'sqrt({x})')} + coalesce(list_sum(list_transform(range(1, CAST(({dof} - 1) // 2 + 1 AS BIGINT)), "
           f"lambda r: exp(ln(2) - ({x}) / 2 - 0.5 * ln(2 * pi()) + (2 * r - 1) * ln(sqrt({x})) "
           f"- (lgamma(2 * r + 1) - r * ln(2) - lgamma(r + 1))))), 0)")
    return (f"(CASE WHEN ({x}) <= 0 THEN 1.0 ELSE least(1.0, CASE WHEN ({dof}) % 2 = 0 "
            f"THEN {even} ELSE {odd} END) END)")


def fisher_p(a: str, r1: str, r2: str, c1: str) -> str:
    """Two-sided Fisher p over the full support, as a scalar SQL expression."""
    def lp(x):
        return f"-(lgamma({x} + 1) + lgamma({r1} - {x} + 1) + lgamma({c1} - {x} + 1) + lgamma({r2} - {c1} + {x} + 1))"
    support = f"range(CAST(greatest(0, {c1} - {r2}) AS BIGINT), CAST(least({r1}, {c1}) + 1 AS BIGINT))"
    obs = lp(a)
    return (f"least(1.0, list_sum(list_transform({support}, lambda x: CASE WHEN {lp('x')} <= {obs} + ln(1 + 1e-7) "
            f"THEN exp({lp('x')} - {obs}) ELSE 0 END)) / list_sum(list_transform({support}, lambda x: exp({lp('x')} - {obs}))))")
