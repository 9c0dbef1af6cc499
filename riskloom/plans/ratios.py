"""Ratio features derived from applications and their credit history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import safe_divide


@dataclass(frozen=True)
class Ratio:
    """A feature defined as `dividend / (smoothing + divisor)`. Use smoothing when the divisor is often zero."""

    name: str
    dividend: str
    divisor: str
    smoothing: float = 0.0

    def column(self, allow_infinite: bool = False) -> Column:
        divisor = (
            F.col(self.divisor) + self.smoothing
            if self.smoothing
            else F.col(self.divisor)
        )
        return safe_divide(F.col(self.dividend), divisor, allow_infinite=allow_infinite)


# Loan affordability, plus employment length, car age and phone age relative to the applicant's age or tenure.
APPLICATION_RATIOS = (
    Ratio("credit_to_annuity_ratio", "amt_credit", "amt_annuity"),
    Ratio("credit_to_goods_ratio", "amt_credit", "amt_goods_price"),
    Ratio("credit_to_income_ratio", "amt_credit", "amt_income_total"),
    Ratio("annuity_to_income_ratio", "amt_annuity", "amt_income_total"),
    Ratio("inc_per_memb", "amt_income_total", "cnt_fam_members"),
    Ratio("inc_per_chld", "amt_income_total", "cnt_children", smoothing=1.0),
    Ratio("employ_to_birth_ratio", "days_employed", "days_birth"),
    Ratio("car_to_birth_ratio", "own_car_age", "days_birth"),
    Ratio("phone_to_birth_ratio", "days_last_phone_change", "days_birth"),
    Ratio("car_to_employ_ratio", "own_car_age", "days_employed"),
)

REQUESTED_TO_OFFERED_RATIO = Ratio(
    "app_credit_perc", "amt_application", "amt_credit", smoothing=1.0
)
PAID_TO_DUE_RATIO = Ratio(
    "payment_ratio", "amt_payment", "amt_instalment", smoothing=1.0
)
