"""Internal rate of return (IRR) of an investment."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    exp,
    lit,
    log,
    raise_error,
    sequence,
    struct,
    transform,
    when,
)

_MAX_ITERATIONS = 60
_TOLERANCE = 1e-14
# Rounding error can keep the final steps slightly above _TOLERANCE, but not above this threshold.
_CONVERGENCE_THRESHOLD = 1e-9


def monthly_log_return(price: Column, cash_flows: Column) -> Column:
    """Solve for the rate ``x`` at which cash flows discounted by ``exp(-month * x)`` sum to ``price``.

    ``cash_flows`` is an array of ``(month, amount)`` structs, with 1-based months and positive
    amounts. The log of their present value is convex and decreasing in ``x``, so Newton's method
    converges to the unique root from any initial guess below it. The highest return implied by a
    single cash flow is such a guess, and it bounds every discounted amount by the price.
    """

    def make_state(rate: Column, step: Column) -> Column:
        return struct(rate.alias("rate"), step.alias("step"))

    def make_sums(present_value: Column, time_weighted_value: Column) -> Column:
        return struct(present_value.alias("value"), time_weighted_value.alias("timed"))

    def newton_step(rate: Column) -> Column:
        def accumulate(acc: Column, flow: Column) -> Column:
            discounted = flow["amount"] * exp(-flow["month"] * rate)
            return make_sums(
                acc["value"] + discounted, acc["timed"] + discounted * flow["month"]
            )

        def update_rate(sums: Column) -> Column:
            step = log(sums["value"] / price) * sums["value"] / sums["timed"]
            return make_state(rate + step, step)

        return aggregate(
            cash_flows, make_sums(lit(0.0), lit(0.0)), accumulate, update_rate
        )

    def get_converged_rate(state: Column) -> Column:
        error = raise_error(
            f"the rate of return did not settle in {_MAX_ITERATIONS} steps"
        )
        return when(state["step"] > _CONVERGENCE_THRESHOLD, error).otherwise(
            state["rate"]
        )

    guess = array_max(
        transform(cash_flows, lambda x: log(x["amount"] / price) / x["month"])
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_ITERATIONS)),
        make_state(guess, lit(1.0)),
        lambda acc, _: when(
            acc["step"] > _TOLERANCE, newton_step(acc["rate"])
        ).otherwise(acc),
        get_converged_rate,
    )
