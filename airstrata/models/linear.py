"""Per-area linear regression and outlier detection from the measures' means and covariances."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, sqrt, try_divide, when

from airstrata.functions.logic import all_of
from airstrata.functions.measures import is_possible
from airstrata.operators.catalog import (
    count_catalog_copies,
    clean_and_join_catalog,
    join_catalog,
)
from airstrata.operators.cleaning import with_code
from airstrata.operators.joins import lookup_join
from airstrata.operators.moments import (
    correlation,
    comoment_column,
    compute_weighted_moments,
)
from airstrata.schemas import MEASURES
from airstrata.storage.workspace import materialize

CO2, HUMIDITY, TEMPERATURE = MEASURES
MEASURE_PAIRS = tuple(combinations(MEASURES, 2))

# A correlation matrix with a determinant at or below this value is numerically singular.
SINGULARITY_TOLERANCE = 1e-12


def fit_co2_regression(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Fit a least-squares regression of CO2 on humidity and temperature for each area.

    The coefficients are null if the solution is not unique.
    """
    predictor_corr = correlation(HUMIDITY, TEMPERATURE)
    determinant = 1 - predictor_corr * predictor_corr

    def slope(predictor: str, other: str) -> Column:
        adjustment = (
            comoment_column(predictor, other)
            * comoment_column(other, CO2)
            / comoment_column(other, other)
        )
        coefficient = (comoment_column(predictor, CO2) - adjustment) / (
            comoment_column(predictor, predictor) * determinant
        )
        return when(determinant > SINGULARITY_TOLERANCE, coefficient)

    slopes = {name: col(f"{name}_slope") for name in (HUMIDITY, TEMPERATURE)}
    mean_contribution = sum(
        slope * col(f"mean_{name}") for name, slope in slopes.items()
    )
    explained_sum_squares = sum(
        slope * comoment_column(name, CO2) for name, slope in slopes.items()
    )
    return (
        compute_weighted_moments(
            _get_in_range_readings(readings, devices), ["area"], MEASURES
        )
        .withColumn("humidity_slope", slope(HUMIDITY, TEMPERATURE))
        .withColumn("temperature_slope", slope(TEMPERATURE, HUMIDITY))
        .select(
            "area",
            col("n").alias("readings"),
            (col(f"mean_{CO2}") - mean_contribution).alias("intercept"),
            *slopes.values(),
            try_divide(explained_sum_squares, comoment_column(CO2, CO2)).alias(
                "r_squared"
            ),
        )
    )


def detect_outliers(
    readings: DataFrame, devices: DataFrame, threshold: float = 16
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance from the area mean exceeds ``threshold``.

    A reading appears once per matching catalog row. Areas with a singular covariance matrix have
    no outliers. Raw rows are scored in a second scan, and only the outliers are deduplicated.
    """
    moments = compute_weighted_moments(
        _get_in_range_readings(readings, devices), ["area"], MEASURES
    )
    models = materialize(_invert_covariances(moments), "area-models")
    deviations = {name: col(name) - col(f"mean_{name}") for name in MEASURES}
    diagonal_terms = sum(
        deviations[a] * deviations[a] * col(f"weight_{a}_{a}") for a in MEASURES
    )
    cross_terms = sum(
        deviations[a] * deviations[b] * col(f"weight_{a}_{b}") for a, b in MEASURE_PAIRS
    )
    in_range_readings = with_code(readings.where(all_of(map(is_possible, MEASURES))))
    return (
        lookup_join(
            join_catalog(in_range_readings, count_catalog_copies(devices, "area")),
            models,
            ["area"],
        )
        .withColumn("score", diagonal_terms + 2 * cross_terms)
        .where(col("score") > threshold)
        .groupBy("area", "code", "timestamp", *MEASURES, "copies")
        .agg(F.max("score").alias("score"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("area", col("code").alias("device"), "timestamp", *MEASURES, "score")
    )


def _get_in_range_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    in_range_readings = readings.where(all_of(map(is_possible, MEASURES)))
    return clean_and_join_catalog(
        in_range_readings, count_catalog_copies(devices, "area")
    )


def _invert_covariances(moments: DataFrame) -> DataFrame:
    """Invert each area's sample covariance matrix using the cofactors of its correlation matrix."""
    r = correlation
    r_ab, r_ac, r_bc = (r(a, b) for a, b in MEASURE_PAIRS)
    determinant = 1 + 2 * r_ab * r_ac * r_bc - r_ab**2 - r_ac**2 - r_bc**2

    def inverse_entry(a: str, b: str) -> Column:
        others = [name for name in MEASURES if name not in (a, b)]
        cofactor = (
            1 - r(*others) ** 2 if a == b else r(a, *others) * r(b, *others) - r(a, b)
        )
        stddev_product = sqrt(comoment_column(a, a) * comoment_column(b, b)) / (
            col("n") - 1
        )
        return (cofactor / (col("determinant") * stddev_product)).alias(
            f"weight_{a}_{b}"
        )

    return (
        moments.withColumn("determinant", determinant)
        .where(
            (col("n") > len(MEASURES)) & (col("determinant") > SINGULARITY_TOLERANCE)
        )
        .select(
            "area",
            *(f"mean_{name}" for name in MEASURES),
            *(inverse_entry(a, a) for a in MEASURES),
            *(inverse_entry(a, b) for a, b in MEASURE_PAIRS),
        )
    )
