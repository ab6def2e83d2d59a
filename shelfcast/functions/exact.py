"""Fixed-point money arithmetic with decimal rounding, independent of row order.

Stored doubles represent decimals with six places, so amounts are handled as integer micros
(millionths). Results match exact decimal arithmetic to the 15-digit precision of the returned
doubles, and ties round away from zero.

``DecimalType`` would give the same results, but sums wide enough for chain-wide revenue
allocate a ``BigDecimal`` per row and make the mart aggregates more than twice as slow.
"""

# Floating-point error can leave an exact tie one ULP too low. This factor, two ULPs above 1, pushes
# it past the rounding boundary and is too small to affect any other value of up to 15 digits.
_TIE_BREAK_FACTOR = "1.0000000000000004d"

# Sums are split into high and low parts at this power of two. Both remain exact integers, and thus
# order-independent, up to a total of 9e15 currency units over 1e13 rows.
_SPLIT_BASE = f"{2**20}d"


def round_half_away_from_zero(value: str) -> str:
    """Round to an integer-valued double, with ties away from zero and no negative zero."""
    return f"(rint(({value}) * {_TIE_BREAK_FACTOR}) + 0d)"


def to_micros(value: str) -> str:
    """Convert a number to integer micros (millionths)."""
    return round_half_away_from_zero(f"({value}) * 1e6")


def exact_integer_sum(value: str) -> str:
    """Build an aggregate that sums integer-valued doubles independently of row order."""
    high = f"rint(({value}) / {_SPLIT_BASE})"
    return f"(sum({high}) * {_SPLIT_BASE} + sum(try_cast(({value}) - {high} * {_SPLIT_BASE} AS bigint)))"


def round_from_micros(micros: str, places: int) -> str:
    """Convert micros back to the original unit, rounded to ``places`` decimals."""
    return f"({round_half_away_from_zero(f'({micros}) / 1e{6 - places}')} / 1e{places})"


def total(value: str) -> str:
    """Build an aggregate for the exact sum of non-null values; null if there are none."""
    return f"({exact_integer_sum(to_micros(value))} / 1e6)"


def mean(value: str) -> str:
    """Build an aggregate for the unrounded mean that, unlike ``avg``, does not accumulate error."""
    micros = to_micros(value)
    remainder = f"avg({value} - {micros} / 1e6)"
    return (
        f"(try_divide({exact_integer_sum(micros)}, count({value}) * 1e6) + {remainder})"
    )


def rounded_mean(value: str, places: int) -> str:
    """Build an aggregate for the exact mean of non-null values, rounded once."""
    return round_from_micros(
        f"try_divide({exact_integer_sum(to_micros(value))}, count({value}))", places
    )


def rounded_relative_diff(value: str, other: str, base: str, places: int) -> str:
    """Compute ``(value - other) / base`` rounded to ``places`` decimals; null when ``base`` is 0.

    ``base`` is one of the two operands. Subtracting near-equal doubles leaves a cancellation error
    that is small relative to ``base`` but not to the difference, so ties also get an absolute
    tolerance.
    """
    relative_diff = f"try_divide({value} - {other}, {base})"
    adjusted = (
        f"{relative_diff} * {_TIE_BREAK_FACTOR} + signum({relative_diff}) * 1e-15"
    )
    return f"({round_half_away_from_zero(f'({adjusted}) * 1e{places}')} / 1e{places})"


def percent(count: str, total_count: str) -> str:
    """Express ``count`` as a percentage of the total, to one decimal; null when the total is 0."""
    return f"((2000 * {count} + {total_count}) div nullif(2 * {total_count}, 0) / 10d)"


def sum_with_zero_tolerance(value: str) -> str:
    """Build a sum aggregate that gives 0 instead of a rounding residual when its terms cancel."""
    return f"if(abs(sum({value})) <= 1e-13 * sum(abs({value})), 0d, sum({value}))"


def ratio_if_positive(numerator: str, denominator: str) -> str:
    """Compute the ratio if the denominator is positive; null otherwise."""
    return f"CASE WHEN {denominator} > 0 THEN ({numerator}) / ({denominator}) END"


# Revenue of one demand row, in micros.
ROW_REVENUE_MICROS = f"(sales_quantity * {to_micros('price')})"

# Row revenue split into integer cents and a remainder in micros. Micros alone exceed a double's
# exact integer range at nine billion; these two parts and their sums stay exact up to 90 trillion.
_PRICE_CENTS = "rint(price * 100)"
REVENUE_CENTS = f"(sales_quantity * {_PRICE_CENTS})"
REVENUE_REMAINDER_MICROS = (
    f"(sales_quantity * ({to_micros('price')} - {_PRICE_CENTS} * 1e4))"
)


def round_to_cents(cents: str, remainder_micros: str) -> str:
    """Combine integer cents and a remainder in micros into an amount rounded to two decimals."""
    carry = f"rint({remainder_micros} / 1e4)"
    total_cents = f"({cents} + {carry})"
    residual = f"({remainder_micros} - {carry} * 1e4)"
    tie_adjustment = f"if(abs({residual}) = 5e3 AND {residual} * {total_cents} >= 0, signum({residual}), 0d)"
    return f"(({total_cents} + {tie_adjustment}) / 100)"


# Aggregate expression for the total revenue of demand rows, rounded once.
ROUNDED_REVENUE = round_to_cents(
    f"sum({REVENUE_CENTS})", f"sum({REVENUE_REMAINDER_MICROS})"
)
