"""Generate seeded synthetic activity for any number of accounts.

Every account follows a latent behavioural profile, which the segmentation should recover. The
generated DataFrames include that profile; ``generate_shop`` projects them to the base table schemas.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    bround,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    format_string,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from learnscope.operators.frames import ensure_parallelism
from learnscope.operators.ranking import with_row_number
from learnscope.sources.schemas import PRICE, TABLE_SCHEMAS
from learnscope.sources.storage import materialize
from tests.generator.draws import KeyedRandom


class CustomerProfile(NamedTuple):
    """Behavioural parameters for one customer segment. Tuples are inclusive ranges."""

    name: str
    weight: float
    purchases: tuple[int, int]
    days_since_purchase: tuple[int, int]
    completion_chance: float
    rating_mean: float
    rating_deviation: float
    sessions_per_course: tuple[int, int]
    session_minutes: tuple[int, int]


# The default customer mix, with one profile per segment.
PROFILES = (
    CustomerProfile(
        "champion", 0.20, (5, 12), (1, 60), 0.85, 4.5, 0.4, (10, 20), (30, 150)
    ),
    CustomerProfile(
        "loyal", 0.25, (3, 7), (1, 120), 0.70, 4.0, 0.5, (8, 16), (20, 120)
    ),
    CustomerProfile(
        "collector", 0.20, (4, 10), (30, 180), 0.15, 3.5, 0.7, (1, 5), (5, 30)
    ),
    CustomerProfile(
        "at_risk", 0.15, (2, 5), (120, 365), 0.55, 3.8, 0.6, (4, 12), (15, 60)
    ),
    CustomerProfile(
        "hibernating", 0.10, (1, 2), (365, 730), 0.35, 3.2, 0.8, (1, 10), (5, 25)
    ),
    CustomerProfile("new", 0.10, (1, 3), (1, 30), 0.40, 4.0, 0.5, (1, 10), (10, 60)),
)


@dataclass(frozen=True)
class Scenario:
    """Generator settings that, with the accounts and the catalogue, fully determine the output."""

    seed: int = 60
    start: date = date(2022, 1, 1)
    end: date = date(2024, 12, 31)
    profiles: tuple[CustomerProfile, ...] = PROFILES
    study_days: int = 180
    rating_chance: float = 0.70


def generate_accounts(spark: SparkSession, count: int) -> DataFrame:
    """Generate sequential customer ids: U0001, U0002 and so on."""
    return spark.range(1, count + 1).select(
        format_string("U%04d", "id").alias("customer_id")
    )


def with_profit_and_cost(catalogue: DataFrame) -> DataFrame:
    """Add the profit and cost per sale, derived from ``course_price`` and ``margin_pct``."""
    profit = expr("course_price * margin_pct").cast(PRICE)
    cost = (col("course_price") - profit).cast(PRICE)
    return catalogue.withColumns({"profit_per_sale": profit, "cogs_per_sale": cost})


def generate_shop(
    accounts: DataFrame, courses: DataFrame, scenario: Scenario
) -> dict[str, DataFrame]:
    """Generate the five base tables for the given customer ids and catalogue."""
    customers = generate_customers(
        ensure_parallelism(accounts), courses.count(), scenario
    )
    purchases = generate_purchases(customers, courses, scenario)
    tables = {
        "customers": customers,
        "courses": courses,
        "purchases": purchases,
        "assessments": generate_assessments(purchases, scenario),
        "logins": generate_logins(purchases, scenario),
    }
    return {name: df.select(*TABLE_SCHEMAS[name].names) for name, df in tables.items()}


def generate_customers(
    accounts: DataFrame, catalogue_size: int, scenario: Scenario
) -> DataFrame:
    """Assign each account a profile, a purchase count, a last purchase date and a joining date."""
    rng = KeyedRandom(scenario.seed, "customer_id")
    last_purchase = date_sub(lit(scenario.end), _within(rng, "days_since_purchase"))
    max_joining_date = date_sub("last_purchase", "purchase_count")
    return (
        accounts.select(
            "customer_id", _pick_profile(rng, scenario.profiles).alias("profile")
        )
        .withColumns(
            {
                "catalogue_size": lit(catalogue_size),
                "purchase_count": least(_within(rng, "purchases"), lit(catalogue_size)),
                "last_purchase": greatest(
                    last_purchase, lit(scenario.start + timedelta(30))
                ),
            }
        )
        .withColumn(
            "joining_date", rng.day("joining", lit(scenario.start), max_joining_date)
        )
    )


def generate_purchases(
    customers: DataFrame, courses: DataFrame, scenario: Scenario
) -> DataFrame:
    """Generate list-price purchases of distinct courses for each row of ``generate_customers``.

    One purchase per customer falls on their ``last_purchase`` date. The optional ``rating_bonus``
    and ``completion_bonus`` columns of ``courses`` are generated randomly if missing.
    """
    course_rng = KeyedRandom(scenario.seed, "course_id")
    bonuses = {
        "rating_bonus": course_rng.uniform("rating bonus", -0.30, 0.30),
        "completion_bonus": course_rng.uniform("completion bonus", -0.15, 0.20),
    }
    missing_bonuses = {
        name: bonus for name, bonus in bonuses.items() if name not in courses.columns
    }
    catalogue = materialize(
        with_row_number(courses.withColumns(missing_bonuses), ["course_id"])
    )

    last_purchase_index = KeyedRandom(scenario.seed, "customer_id").integer(
        "final", 0, col("purchase_count") - 1
    )
    random_date = KeyedRandom(scenario.seed, "purchase_id").day(
        "purchase", date_add("joining_date", 1), col("last_purchase")
    )
    purchase_date = when(
        col("pick") == last_purchase_index, col("last_purchase")
    ).otherwise(random_date)
    return (
        customers.select(
            "*",
            posexplode(_sample_course_indices(scenario.seed)).alias("pick", "position"),
        )
        .join(catalogue, "position")
        .withColumn("purchase_id", expr("concat('P-', customer_id, '-', pick + 1)"))
        .withColumn("purchase_date", purchase_date)
        .withColumn("amount_paid", col("course_price"))
    )


def generate_logins(purchases: DataFrame, scenario: Scenario) -> DataFrame:
    """Generate logins spread over the study period of each row of ``generate_purchases``."""
    session_count = _within(
        KeyedRandom(scenario.seed, "purchase_id"), "sessions_per_course"
    )
    session_numbers = when(session_count > 0, sequence(lit(1), session_count))
    rng = KeyedRandom(scenario.seed, "login_id")
    return (
        purchases.withColumn("session", explode(session_numbers))
        .withColumn(
            "login_id", expr("concat('L', substr(purchase_id, 2), '-', session)")
        )
        .withColumn(
            "login_date",
            rng.day("login", col("purchase_date"), _study_end_date(scenario)),
        )
        .withColumn("login_duration", _within(rng, "session_minutes"))
    )


def generate_assessments(purchases: DataFrame, scenario: Scenario) -> DataFrame:
    """Generate one assessment per row of ``generate_purchases``, adjusted by the course's bonuses."""
    rng = KeyedRandom(scenario.seed, "purchase_id")
    profile = col("profile")
    is_finished = rng.uniform("finished") < profile.completion_chance
    is_rated = rng.uniform("rated") < scenario.rating_chance
    progress = when(is_finished, rng.uniform("progress", 0.80, 1.00)).otherwise(
        rng.uniform("progress", 0.02, 0.79)
    )
    completion_rate = _clamp(progress + col("completion_bonus"), 0, 1)
    base_rating = rng.normal("rating", profile.rating_mean, profile.rating_deviation)
    half_stars = _clamp(bround(2 * (base_rating + col("rating_bonus"))), 1, 10)
    completion_date = rng.day(
        "completion", date_add("purchase_date", 1), _study_end_date(scenario)
    )
    return purchases.withColumns(
        {
            "assessment_id": expr("concat('A', substr(purchase_id, 2))"),
            "completion_rate": completion_rate.cast("decimal(3,2)"),
            "rating": when(is_rated, half_stars / 2).cast("decimal(2,1)"),
            "completion_date": when(is_finished, completion_date),
        }
    )


def _pick_profile(rng: KeyedRandom, profiles: tuple[CustomerProfile, ...]) -> Column:
    *thresholds, total_weight = accumulate(profile.weight for profile in profiles)
    sample = rng.uniform("profile", 0, total_weight)
    index = sum(((sample > threshold).cast("int") for threshold in thresholds), lit(0))
    profile_structs = [
        struct(
            *(
                lit(list(value) if isinstance(value, tuple) else value).alias(name)
                for name, value in profile._asdict().items()
            )
        )
        for profile in profiles
    ]
    return get(array(*profile_structs), index)


def _sample_course_indices(seed: int) -> Column:
    """Sample catalogue positions without replacement using Floyd's algorithm, one step per sample."""

    def add_sample(acc: Column, upper_bound: Column) -> Column:
        candidate = KeyedRandom(seed, "customer_id", upper_bound).integer(
            "course", 1, upper_bound
        )
        is_duplicate = array_contains(acc, candidate)
        return array_append(acc, when(is_duplicate, upper_bound).otherwise(candidate))

    upper_bounds = expr("sequence(catalogue_size - purchase_count + 1, catalogue_size)")
    indices = aggregate(upper_bounds, array().cast("array<int>"), add_sample)
    return when(col("purchase_count") > 0, indices)


def _within(rng: KeyedRandom, range_field: str) -> Column:
    bounds = col(f"profile.{range_field}")
    return rng.integer(range_field, bounds[0], bounds[1])


def _study_end_date(scenario: Scenario) -> Column:
    return least(date_add("purchase_date", scenario.study_days), lit(scenario.end))


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(lit(low), least(value, lit(high)))
