"""Regress applicant counts on advert features and predict them for new adverts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import create_small_dataframe
from jobpanel.operators.categories import Vocabulary, slot_terms
from jobpanel.operators.least_squares import CONSTANT, Fit, fit_least_squares
from jobpanel.operators.skew import salted_lookup_join, salts_for_hot_keys
from jobpanel.schemas import DOUBLE, TEXT, build_schema

LABEL = "num_applicants"

# Regressors other than the category dummies. Cairo is omitted as the reference location.
REGRESSORS = (
    "days_posted",
    "no_company_identity",
    "career_entry",
    "career_manager",
    "min_bachelors",
    "gender_female",
    "gender_male",
    "parttime",
    "contract",
    "some_travel",
    "experience_min",
    "experience_max",
    "language_english",
    "giza",
    "alexandria",
    "other_region",
    "requirements_num",
    "requirement_bachelor",
)

# Reference categories, omitted from the dummy variables.
BASELINES = ("industry:Software", "role:Engineering")

# The application rate declines over time, and attractive adverts gain more applicants every week. The forecast
# therefore includes the square root of the advert's age and its interaction with each of the other regressors.
_ROOT_AGE = "sqrt(greatest(days_posted, 0))"
_GROWTH_TERMS = {"root_age": _ROOT_AGE} | {
    f"root_age*{name}": f"{_ROOT_AGE} * {name}" for name in REGRESSORS[1:]
}


def _dense_terms(growth: bool) -> dict[str, str]:
    """Map each model term other than the category dummies to its SQL expression."""
    return {name: name for name in REGRESSORS} | (_GROWTH_TERMS if growth else {})


def applicant_regression(features: DataFrame, growth: bool = False) -> Fit:
    """Regress applicants on advert features by least squares, with software, engineering and Cairo as baselines.

    ``growth`` adds age terms that greatly improve predictions, but coefficients are then not individually interpretable.
    """
    dense = _dense_terms(growth)
    active = F.array(*slot_terms().values())
    dummies = [
        dummy.term
        for dummy in Vocabulary.learn(features).dummies
        if dummy.term not in BASELINES
    ]
    return fit_least_squares(
        features,
        LABEL,
        list(dense),
        F.array(*map(F.expr, dense.values())),
        dummies,
        active,
    )


@dataclass(frozen=True)
class ApplicantModel:
    """Coefficients keyed by term. Term names encode their categories, so the vocabulary can be derived from them."""

    coefficients: dict[str, float]

    @classmethod
    def of_estimates(cls, estimates: DataFrame) -> "ApplicantModel":
        """Build a model from a table of estimates with one row per term."""
        return cls(dict(estimates.select("term", "coefficient").collect()))

    @property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.of_terms(sorted(self.coefficients))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, clipped to a minimum of 0. Unseen categories contribute 0."""
        dummies = [
            (dummy.term, self.coefficients[dummy.term])
            for dummy in self.vocabulary.dummies
        ]
        weights = create_small_dataframe(
            features.sparkSession, dummies, build_schema(term=TEXT, weight=DOUBLE)
        )
        terms = {f"_{slot}_term": term for slot, term in slot_terms().items()}
        df = features.withColumns(terms)
        for name, salts in zip(
            terms, salts_for_hot_keys(df, *([name] for name in terms))
        ):
            df = salted_lookup_join(
                df,
                weights.toDF(name, f"{name}_weight"),
                [name],
                features.columns,
                salts=salts,
            )
        contributions = [
            f"{self.coefficients.get(CONSTANT, 0)!r}D",
            *(
                f"{self.coefficients.get(term, 0)!r}D * {expr}"
                for term, expr in _dense_terms(growth=True).items()
            ),
            *(f"coalesce({name}_weight, 0)" for name in terms),
        ]
        return df.selectExpr(
            *features.columns, f"greatest({' + '.join(contributions)}, 0D) AS predicted"
        )


def forecast_error_metrics(predictions: DataFrame) -> DataFrame:
    """Return a single row of error metrics over the predictions with a non-null label."""
    return predictions.selectExpr(
        f"count({LABEL}) AS n_obs",
        f"avg(pow(predicted - {LABEL}, 2)) AS mean_squared_error",
        f"avg(abs(predicted - {LABEL})) AS mean_absolute_error",
        f"var_pop({LABEL}) AS label_variance",
    )
