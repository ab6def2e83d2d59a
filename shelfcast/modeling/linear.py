"""An interpretable linear demand model with one weight per numeric feature and category label."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from shelfcast.functions.formulas import derive
from shelfcast.modeling.demand_model import LABEL, distinct_examples, feature_columns
from shelfcast.modeling.encoding import Vocabulary, count_labels
from shelfcast.schemas import BIGINT, DOUBLE, STRING, build_schema
from shelfcast.session import run_concurrently, create_small_dataframe

# The terms are collinear: a column's indicators sum to the intercept term. A small ridge penalty
# selects the minimum-norm solution.
_RIDGE_PENALTY = 1e-6

_WEIGHTS_SCHEMA = build_schema(
    feature=STRING, label=STRING, nonzero_rows=BIGINT, weight=DOUBLE
)


def _assemble_sparse_features(
    df: DataFrame, numeric_cols: list[str], vocabulary: Vocabulary
) -> DataFrame:
    """Add a sparse ``features`` vector of the numeric columns followed by the indicators."""
    # MLlib uses labels as attribute names and rejects empty names, so prefix every label.
    df = derive(df, **{name: f"concat('=', {name})" for name in vocabulary})
    stages = []
    for name, labels in vocabulary.items():
        prefixed_labels = [f"={label}" for label in labels]
        stages += [
            StringIndexerModel.from_labels(
                prefixed_labels, name, f"_{name}_code", "keep"
            ),
            OneHotEncoder(inputCol=f"_{name}_code", outputCol=f"_{name}_terms"),
        ]
    input_cols = [*numeric_cols, *(f"_{name}_terms" for name in vocabulary)]
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    return Pipeline(stages=stages).fit(df).transform(df)


def fit_linear_weights(train_df: DataFrame) -> DataFrame:
    """Fit a least-squares model and return each term's unscaled weight and nonzero row count.

    True is encoded as 1, false and null as 0. Every label gets a weight, regardless of cardinality.
    """
    spark = train_df.sparkSession
    features = feature_columns(train_df)
    string_cols = [
        name for name in features if train_df.schema[name].dataType == STRING
    ]
    numeric_exprs = {
        name: f"coalesce(double({name}), 0d)"
        for name in features
        if name not in string_cols
    }
    examples_df = derive(distinct_examples(train_df), **numeric_exprs)
    nonzero_count_exprs = [f"sum(if({name} = 0, 0, weight))" for name in numeric_exprs]
    label_counts, row_counts = run_concurrently(
        spark,
        lambda: sorted(
            count_labels(examples_df, string_cols, uses="sum(weight)")
            .dropna()
            .collect()
        ),
        examples_df.selectExpr("sum(weight)", *nonzero_count_exprs).first,
    )
    vocabulary = {}
    for name, label, _ in label_counts:
        vocabulary.setdefault(name, []).append(label)

    regression = LinearRegression(
        labelCol=LABEL, weightCol="weight", regParam=_RIDGE_PENALTY, maxIter=500
    )
    model = regression.fit(
        _assemble_sparse_features(examples_df, list(numeric_exprs), vocabulary)
    )
    terms = [
        (name, None, n) for name, n in zip(["intercept", *numeric_exprs], row_counts)
    ] + label_counts
    weights = zip(terms, [model.intercept, *model.coefficients.toArray()], strict=True)
    return create_small_dataframe(
        spark, [(*term, weight) for term, weight in weights], _WEIGHTS_SCHEMA
    )
