"""Predict churn with a logistic regression trained on won and lost renewals.

Features are limited to what is known before a renewal is discussed. Status and category would
cause target leakage, and the customer key is used only for the train/test split.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.functions.dates import completed_years
from renewlens.functions.labels import bucketize
from renewlens.functions.numbers import REVENUE
from renewlens.operators.aggregates import summarize
from renewlens.operators.ordering import with_global_index
from renewlens.reports.segments import COMPANY_ATTRIBUTES
from renewlens.reports.tally import has_outcome
from renewlens.session import materialize, new_scratch_path

_MISSING = "(missing)"


def score_renewals(
    renewals: DataFrame,
    supplemental: DataFrame,
    l2_penalty: float = 10.0,
    min_category_fraction: float = 1e-5,
) -> DataFrame:
    """Fit the model and score every renewal with a `loss_probability`.

    Also returns `band`, `price`, `prospectoutcome`, the `label` (1 lost, 0 won, else null) and the
    `data_split`: 'open' without a label or a key, 'test' if the key ends in 0 or 1, and otherwise
    'train'. A category gets its own coefficient if it occurs in at least `min_category_fraction`
    of the training rows; rarer ones, such as pasted notes, are treated as average. `l2_penalty` is
    a ridge penalty that shrinks infrequent categories towards the average.
    """
    numeric = _numeric_features()
    categorical = _categorical_features()
    output_cols = ["coref", "band", "price", "prospectoutcome", "label", "data_split"]
    features = [value.alias(name) for name, value in {**numeric, **categorical}.items()]
    prospects = _with_label_and_split(renewals).join(
        _aggregate_company_attributes(supplemental), "coref", "left"
    )
    features_df = materialize(prospects.select(*output_cols, *features))
    scored_df = _fit_and_score(
        features_df, list(numeric), list(categorical), l2_penalty, min_category_fraction
    )
    return scored_df.select(*output_cols, "loss_probability")


def evaluate_on_test_split(scores: DataFrame) -> DataFrame:
    """Return one row of test metrics: size, loss rate, mean prediction, Brier score and ROC AUC.

    The AUC is exact, computed from the Mann-Whitney U statistic with average ranks for ties.
    """
    label = F.col("label")
    probability = F.col("loss_probability")
    test_df = scores.filter(F.col("data_split") == "test").select(label, probability)
    ranked_df, row_count = with_global_index(test_df, [probability], "rank")
    score_groups = summarize(
        ranked_df,
        [probability],
        rank=F.avg("rank"),
        lost=F.sum(label),
        predicted=F.sum(probability),
        squared_error=F.sum((probability - label) ** 2),
    )
    lost_count = F.sum("lost").cast("double")
    u_statistic = (
        F.sum(F.col("lost") * F.col("rank")) - lost_count * (lost_count - 1) / 2
    )
    return summarize(
        score_groups,
        [],
        test_rows=F.lit(row_count).cast("long"),
        loss_rate=F.try_divide(lost_count, F.lit(row_count)),
        mean_probability=F.try_divide(F.sum("predicted"), F.lit(row_count)),
        brier_score=F.try_divide(F.sum("squared_error"), F.lit(row_count)),
        area_under_roc=F.try_divide(u_statistic, lost_count * (row_count - lost_count)),
    )


def revenue_forecast(scores: DataFrame) -> DataFrame:
    """Return won revenue, pending revenue and the pending revenue expected to renew, per band.

    Assumes pending customers behave like won and lost customers with the same features.
    """
    is_pending = has_outcome(rules.PENDING)
    price = F.zeroifnull("price")
    renewal_probability = F.when(is_pending, 1 - F.col("loss_probability")).otherwise(
        0.0
    )
    return summarize(
        scores,
        ["band"],
        won_revenue=F.sum(F.when(has_outcome(rules.WON), price).otherwise(0)).cast(
            REVENUE
        ),
        pending_customers=F.count_if(is_pending),
        pending_revenue=F.sum(F.when(is_pending, price).otherwise(0)).cast(REVENUE),
        expected_renewals=F.sum(renewal_probability),
        expected_kept_revenue=F.sum(renewal_probability * price).cast(REVENUE),
    )


def _fit_and_score(
    features_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    l2_penalty: float,
    min_fraction: float,
) -> DataFrame:
    """Fit the model on the training split and add `loss_probability` to every row.

    The features are coarse, so many customers share them. The optimiser iterates over weighted
    distinct combinations, whose number plateaus as the table grows.
    """
    train_df = features_df.filter(F.col("data_split") == "train")
    weighted_df = materialize(
        summarize(
            train_df, ["label", *numeric_cols, *categorical_cols], weight=F.count("*")
        )
    )
    train_count, lost_count = weighted_df.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).first()
    if not lost_count or lost_count == train_count:
        # With fewer than two classes, fall back to the Laplace-smoothed loss rate.
        loss_rate = ((lost_count or 0) + 1) / ((train_count or 0) + 2)
        return features_df.withColumn("loss_probability", F.lit(loss_rate))

    index_cols = [f"{name}_index" for name in categorical_cols]
    one_hot_cols = [f"{name}_is" for name in categorical_cols]
    indexers = [
        StringIndexerModel.from_labels(
            values, name, f"{name}_index", handleInvalid="keep"
        )
        for name, values in _build_vocabularies(
            weighted_df, categorical_cols, min_fraction * train_count
        ).items()
    ]
    # Out-of-vocabulary values map to the last index, which the encoder drops.
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=one_hot_cols, dropLast=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / train_count,
        standardization=False,
        tol=1e-4,
    )
    model = Pipeline(stages=[*indexers, encoder, assembler, regression]).fit(
        weighted_df
    )
    model.stages[-1] = _without_summary(weighted_df.sparkSession, model.stages[-1])
    probability = vector_to_array("probability")[1]
    return model.transform(features_df).withColumn("loss_probability", probability)


def _without_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Strip the training summary by saving and reloading the model.

    Scoring sends the model to the executors. The summary references the session, which can't be
    serialised once any of its jobs has used an `Observation`, as the cleaning job does.
    """
    path = new_scratch_path(spark)
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)


def _build_vocabularies(
    weighted_df: DataFrame, categorical_cols: Sequence[str], min_count: float
) -> dict[str, list[str]]:
    """Return each column's values with at least `min_count` customers, plus the missing token."""
    counts = summarize(
        weighted_df.unpivot("weight", categorical_cols, "name", "value"),
        ["name", "value"],
        rows=F.sum("weight"),
    )
    vocabularies = {name: {_MISSING} for name in categorical_cols}
    for name, value, _ in counts.filter(F.col("rows") >= min_count).collect():
        vocabularies[name].add(value)
    return {name: sorted(values) for name, values in vocabularies.items()}


def _with_label_and_split(renewals: DataFrame) -> DataFrame:
    label = F.when(has_outcome(rules.LOST), 1).when(has_outcome(rules.WON), 0)
    is_test = F.substring("coref", -1, 1).isin("0", "1")
    is_open = label.isNull() | F.col("coref").isNull()
    split = F.when(is_open, "open").when(is_test, "test").otherwise("train")
    return renewals.withColumns({"label": label, "data_split": split})


def _aggregate_company_attributes(supplemental: DataFrame) -> DataFrame:
    """Return one row per customer with its earliest registration date and one value per attribute.

    Values are replaced by their 64-bit hashes because `min` on strings needs a sort aggregation.
    """
    attribute_aggs = {
        name: F.min(F.when(F.col(name).isNotNull(), F.xxhash64(name)))
        for name in COMPANY_ATTRIBUTES
    }
    return summarize(
        supplemental, ["coref"], registered=F.min("registrationdate"), **attribute_aggs
    )


def _numeric_features() -> dict[str, Column]:
    """Return log2-scaled sizes (rounded to 0.5) and tenure, so mistyped outliers can't dominate.

    Null and negative values are clamped to the minimum.
    """
    log_features = {
        f"log_{name}": F.round(F.log2(F.greatest(F.col(name), F.lit(1))) * 2) / 2
        for name in ("clients", "employees", "price")
    }
    return {**log_features, "log_tenure": F.log2(F.greatest(_tenure(), F.lit(0)) + 1)}


def _categorical_features() -> dict[str, Column]:
    """Return the categorical features as strings, with null encoded as its own category."""
    period = bucketize(F.col("renewaldate"), rules.PERIODS, rules.PERIOD_DEFAULT)
    features = {
        **{name: F.col(name) for name in COMPANY_ATTRIBUTES},
        "band_level": F.col("band"),
        "period": period,
        "no_clients": F.col("clients").isNull(),
        "no_tenure": _tenure().isNull(),
    }
    return {
        name: F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(_MISSING))
        for name, value in features.items()
    }


def _tenure() -> Column:
    return completed_years(F.col("registered"), F.col("renewaldate"))
