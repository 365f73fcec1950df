"""Distribution tails and test statistics as Spark column expressions.

Spark has no erfc, lgamma or chi-square tail, so they are written here from published
formulas and evaluated inside whole-stage code generation:

* normal tail: Hart's rational approximation (1968) in the form given by West (2005),
  "Better approximations to cumulative normal functions"; relative error below 1e-8;
* log-gamma: Stirling's series after shifting the argument to at least 8;
* chi-square tail for whole degrees of freedom: the finite series of Abramowitz and
  Stegun 26.4.4 and 26.4.5, summed in log space with ``aggregate``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's coefficients for the normal tail: numerator and denominator polynomials in |z|,
# highest power first, then the continued-fraction constants used above |z| = 7.07.
HART_NUMERATOR = (0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
                  112.079291497871, 221.213596169931, 220.206867912376)
HART_DENOMINATOR = (0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
                    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)
HART_SWITCH = 7.07106781186547
SQRT_2PI = 2.506628274631


def _horner(x: Column, coefficients: tuple[float, ...]) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_tail(z: Column) -> Column:
    """P(Z > |z|) for a standard normal Z."""
    a = F.abs(z)
    e = F.exp(-a * a / 2)
    rational = e * _horner(a, HART_NUMERATOR) / _horner(a, HART_DENOMINATOR)
    frac = a + F.lit(0.65)
    for k in (4, 3, 2, 1):
        frac = a + F.lit(float(k)) / frac
    continued = e / frac / SQRT_2PI
    return F.when(a > 37, F.lit(0.0)).when(a < HART_SWITCH, rational).otherwise(continued)


def two_sided_p(z: Column) -> Column:
    """P(|Z| > |z|); null for null, which ``least`` alone would turn into 1."""
    return F.when(z.isNotNull(), F.least(F.lit(1.0), 2 * normal_tail(z)))


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1 (Stirling's series on x + 8, shifted back)."""
    y = x + 8
    shift = F.log(x)
    for k in range(1, 8):
        shift = shift + F.log(x + k)
    series = ((y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y)
              - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5)) - 1 / (1680 * F.pow(y, 7)))
    return series - shift


def log_factorial(n: Column) -> Column:
    return log_gamma(n.cast("double") + 1)


def chi2_tail(x: Column, dof: Column) -> Column:
    """P(X > x) for chi-square X with whole ``dof`` >= 1."""
    x = x.cast("double")
    half = x / 2
    # even dof: exp(-x/2) * sum_{i<dof/2} (x/2)^i / i!
    even = F.aggregate(
        F.sequence(F.lit(1), F.greatest((dof / 2).cast("int") - 1, F.lit(0))),
        F.struct((-half).alias("lt"), F.exp(-half).alias("s")),
        lambda acc, i: F.struct((acc["lt"] + F.log(half) - F.log(i.cast("double"))).alias("lt"),
                                (acc["s"] + F.exp(acc["lt"] + F.log(half) - F.log(i.cast("double")))).alias("s")),
        lambda acc: F.when((dof / 2).cast("int") >= 2, acc["s"]).otherwise(F.exp(-half)))
    # odd dof: 2 Q(sqrt x) + sum_{r=1}^{(dof-1)/2} 2 phi(sqrt x) x^{(2r-1)/2} / (2r-1)!!
    root = F.sqrt(x)
    first = F.log(F.lit(2.0)) - half - 0.5 * math.log(2 * math.pi) + F.log(root)
    odd_terms = F.aggregate(
        F.sequence(F.lit(1), F.greatest(((dof - 1) / 2).cast("int"), F.lit(1))),
        F.struct(first.alias("lt"), F.lit(0.0).alias("s"), F.lit(1).alias("r")),
        lambda acc, i: F.struct(
            (acc["lt"] + F.log(x) - F.log((2 * acc["r"] + 1).cast("double"))).alias("lt"),
            (acc["s"] + F.exp(acc["lt"])).alias("s"), (acc["r"] + 1).alias("r")),
        lambda acc: F.when(dof >= 3, acc["s"]).otherwise(F.lit(0.0)))
    odd = 2 * normal_tail(root) + odd_terms
    tail = F.when(dof % 2 == 0, even).otherwise(odd)
    return F.when(x <= 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), tail))


def pooled_z(da: Column, na: Column, db: Column, nb: Column) -> Column:
    """Pooled two-proportion z of side A against side B; 0 when the standard error is 0,
    null when a side is empty."""
    pa, pb = da / na, db / nb
    p = (da + db) / (na + nb)
    se = F.sqrt(p * (1 - p) * (1 / na + 1 / nb))
    return F.when((na > 0) & (nb > 0), F.when(se > 0, (pa - pb) / se).otherwise(F.lit(0.0)))


def cohens_h(pa: Column, pb: Column) -> Column:
    return 2 * (F.asin(F.sqrt(pa)) - F.asin(F.sqrt(pb)))


def effect_size(value: Column, small: float, medium: float) -> Column:
    a = F.abs(value)
    return F.when(a < small, "small").when(a < medium, "medium").when(a.isNotNull(), "large")
