"""Leakage-safe preprocessing of the model frame into the model matrix.

Every statistic is learned on the training split only.  Each fitted step is a
``pyspark.ml`` Estimator whose Model keeps its fitted state as a JSON
parameter (so a ``PipelineModel`` saves and loads with the standard
writers) and whose ``transform`` is a single projection.  Each fit computes
the statistics of all its columns in one aggregate.

Steps, in order: missing-value flags, median fill of numbers, mode fill of
text and booleans, ordinal codes of the band columns, one-hot columns of the
nominal columns, alignment to the fitted column list, and scaling (standard
or robust per column), then vector assembly.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.bands import ORDINAL_ORDERS
from ..functions.hashing import hash_order_key
from ..functions.quantiles import exact_quantiles
from ..functions.ranking import positions

ID_COLUMNS = ["loan_id", "credit_id"]
LABEL = "is_default"
NOMINAL = ["gender", "marital_status", "employment_type", "loan_type"]
ORDINAL = list(ORDINAL_ORDERS)
BOOLEAN = ["is_secured"]
ROBUST_SCALED = ["annual_income", "income_per_dependent", "loan_amount", "emi_amount"]
STANDARD_SCALED = [
    "age", "dependents", "log_annual_income", "employment_stability_ratio", "credit_score", "total_accounts",
    "active_accounts", "overdue_30_count", "overdue_60_count", "overdue_90_count", "delinquency_severity_score",
    "enquiries_last_6m", "enquiry_velocity", "credit_history_length_months", "log_loan_amount",
    "loan_term_months", "interest_rate", "emi_to_income_ratio", "loan_to_income_ratio",
    "interest_to_principal_ratio", "total_loans", "total_exposure_to_income",
]
FEATURES_VECTOR = "features"


# Splits ---------------------------------------------------------------------

def _class_sizes(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_rows"))


def stratified_split(frame: DataFrame, test_share: float = 0.2, seed: int = 42, label: str = LABEL,
                     key: str = "loan_id") -> DataFrame:
    """Add ``split`` ('train'/'test'): exactly round-half-up(test_share·n) test rows per class.

    Rows are ordered within their class by a seeded 64-bit hash of the key
    (ties by key) with the distributed rank helper, so the split is the same
    for any partitioning and never ranks a whole class in one task.
    """
    keyed = frame.withColumn("_hash", hash_order_key(seed, key).cast("double"))
    ranked = positions(keyed, "_hash", key, group_by=(label,), output="_pos")
    sizes = _class_sizes(frame, label)
    j = ranked.join(F.broadcast(sizes), label, "inner")
    test = F.col("_pos") < F.floor(F.col("_class_rows") * float(test_share) + 0.5)
    return j.withColumn("split", F.when(test, "test").otherwise("train")).drop("_hash", "_pos", "_class_rows")


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 42, label: str = LABEL,
                     key: str = "loan_id") -> DataFrame:
    """Add ``fold`` in 0..k−1: rank within class by a seeded hash, fold = rank mod k."""
    keyed = train.withColumn("_hash", hash_order_key(seed * 7919 + 1, key).cast("double"))
    ranked = positions(keyed, "_hash", key, group_by=(label,), output="_pos")
    return ranked.withColumn("fold", F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_hash", "_pos")


def class_weights(frame: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weight n/(2·rows) per class and the negative-to-positive ratio."""
    sizes = _class_sizes(frame, label)
    totals = frame.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_n1"),
                       F.count_if(F.col(label) == 0).alias("_n0"))
    j = sizes.crossJoin(F.broadcast(totals))
    return j.select(F.col(label).cast("int").alias(label), F.col("_class_rows").cast("bigint").alias("rows"),
                    (F.col("_n") / (2.0 * F.col("_class_rows"))).alias("balanced_weight"),
                    F.when(F.col("_n1") > 0, F.col("_n0") / F.col("_n1")).alias("negative_to_positive"))


def with_balanced_weight(df: DataFrame, label: str = LABEL, positive_weight: float | None = None,
                         scheme: str = "balanced") -> DataFrame:
    """Add ``weight``: balanced n/(2·n_class), ``n0/n1`` for defaults ("ratio"), or a fixed positive weight."""
    sizes = df.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_n1"),
                   F.count_if(F.col(label) == 0).alias("_n0"))
    j = df.crossJoin(F.broadcast(sizes))
    pos = F.col(label) == 1
    if positive_weight is not None:
        w = F.when(pos, F.lit(float(positive_weight))).otherwise(1.0)
    elif scheme == "ratio":
        w = F.when(pos, F.col("_n0") / F.col("_n1")).otherwise(1.0)
    else:
        w = F.when(pos, F.col("_n") / (2.0 * F.col("_n1"))).otherwise(F.col("_n") / (2.0 * F.col("_n0")))
    return j.withColumn("weight", w.cast("double")).drop("_n", "_n1", "_n0")


# Fitted stages ----------------------------------------------------------------

class _HasState(Params):
    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)
    inputCols = Param(Params._dummy(), "inputCols", "columns the step applies to", typeConverter=TypeConverters.toListString)

    def _state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def getInputCols(self):
        return self.getOrDefault(self.inputCols)


class _StateModel(Model, _HasState, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted step: its state is JSON, its transform a projection."""

    def __init__(self, state: str = "{}", inputCols=None):
        super().__init__()
        self._setDefault(state="{}", inputCols=[])
        self._set(state=state, inputCols=inputCols or [])

    def _projection(self, df: DataFrame, state: dict) -> DataFrame:
        raise NotImplementedError

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._projection(df, self._state())


class _StateEstimator(Estimator, _HasState):
    model_class: type = _StateModel

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._setDefault(state="{}", inputCols=[])
        self._set(**self._input_kwargs)

    def _statistics(self, df: DataFrame, cols: list[str]) -> dict:
        raise NotImplementedError

    def _fit(self, df: DataFrame):
        cols = [c for c in self.getInputCols() if c in df.columns]
        return self.model_class(state=json.dumps(self._statistics(df, cols)), inputCols=cols)


class MissingIndicatorModel(_StateModel):
    def _projection(self, df, state):
        return df.withColumns({f"{c}_is_missing": F.col(c).isNull().cast("int") for c in state["flagged"]})


class MissingIndicator(_StateEstimator):
    """Flags ``<col>_is_missing`` for every input column that has a null in the fitting rows."""
    model_class = MissingIndicatorModel

    def _statistics(self, df, cols):
        if not cols:
            return {"flagged": [], "counts": {}}
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
        return {"flagged": [c for c in cols if row[c] > 0], "counts": {c: int(row[c]) for c in cols}}


class MedianImputerModel(_StateModel):
    def _projection(self, df, state):
        # The median of integers can lie between two of them.
        return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(v)))
                               for c, v in state["fill"].items() if v is not None})


class MedianImputer(_StateEstimator):
    """Fills numbers with the fitted median (interpolated; exact unless ``relativeError`` is set)."""
    model_class = MedianImputerModel
    relativeError = Param(Params._dummy(), "relativeError", "0 for exact medians, else the rank error of "
                          "approximate ones", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, relativeError=0.0):
        super(_StateEstimator, self).__init__()
        self._setDefault(state="{}", inputCols=[], relativeError=0.0)
        self._set(**self._input_kwargs)

    def _statistics(self, df, cols):
        if not cols:
            return {"fill": {}, "nulls": {}}
        err = self.getOrDefault(self.relativeError)
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
        if err:
            medians = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, int(1 / err)).alias(c) for c in cols]).first().asDict()
        else:
            medians = {c: found and found[0] for c, found in exact_quantiles(df, cols, [0.5]).items()}
        return {"fill": medians, "nulls": {c: int(row[c]) for c in cols}}


class ModeImputerModel(_StateModel):
    def _projection(self, df, state):
        out = {}
        for c, v in state["fill"].items():
            dtype = df.schema[c].dataType
            value = (v == "true") if isinstance(dtype, T.BooleanType) else v
            out[c] = F.coalesce(F.col(c), F.lit(value).cast(dtype))
        return df.withColumns(out) if out else df


class ModeImputer(_StateEstimator):
    """Fills text and booleans with the most frequent value (ties to the smallest), 'Unknown' if all null."""
    model_class = ModeImputerModel

    def _statistics(self, df, cols):
        if not cols:
            return {"fill": {}, "nulls": {}}
        row = df.agg(*[F.mode(F.col(c).cast("string"), True).alias(c) for c in cols],
                     *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in cols]).first()
        return {"fill": {c: (row[c] if row[c] is not None else "Unknown") for c in cols},
                "nulls": {c: int(row[f"{c}__nulls"]) for c in cols}}


class OrdinalEncoder(Transformer, _HasState, DefaultParamsReadable, DefaultParamsWritable):
    """Zero-based codes of ordered band columns; unknown or null values give −1."""

    def __init__(self, orders: dict | None = None):
        super().__init__()
        self._setDefault(state="{}", inputCols=[])
        orders = orders or ORDINAL_ORDERS
        self._set(state=json.dumps({"orders": orders}), inputCols=list(orders))

    def _transform(self, df):
        out = {}
        for c, levels in self._state()["orders"].items():
            if c in df.columns:
                pairs = []
                for i, v in enumerate(levels):
                    pairs += [F.lit(v), F.lit(i)]
                out[c] = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(c)), F.lit(-1)).cast("int")
        return df.withColumns(out)


class OneHotModel(_StateModel):
    def _projection(self, df, state):
        out = {}
        for c, levels in state["levels"].items():
            for v in levels:
                out[f"{c}_{v}"] = F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))
        return df.withColumns(out) if out else df


class OneHot(_StateEstimator):
    """``<col>_<level>`` 0/1 columns for every sorted level seen in the fitting rows; no level dropped."""
    model_class = OneHotModel

    def _statistics(self, df, cols):
        if not cols:
            return {"levels": {}}
        row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
        return {"levels": {c: list(row[c]) for c in cols}}


class AlignModel(_StateModel):
    def _projection(self, df, state):
        cols = []
        for c in state["columns"]:
            if c not in df.columns:
                cols.append(F.lit(0.0).alias(c))
                continue
            dtype = df.schema[c].dataType
            if isinstance(dtype, T.BooleanType):
                cols.append(F.col(c).cast("int").cast("double").alias(c))
            elif isinstance(dtype, T.StringType):
                cols.append(F.coalesce(F.col(c).try_cast("double"), F.lit(0.0)).alias(c))
            else:
                cols.append(F.col(c).cast("double").alias(c))
        keep = [c for c in state["passthrough"] if c in df.columns]
        return df.select(*keep, *cols)


class Align(_StateEstimator):
    """Fixes the matrix columns and order at fit time; at transform booleans become 0/1,
    leftover text becomes numbers (0 on failure), absent columns 0 and extra columns are dropped."""
    model_class = AlignModel
    passthrough = Param(Params._dummy(), "passthrough", "id and label columns kept as they are",
                        typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols=None, passthrough=None):
        super(_StateEstimator, self).__init__()
        self._setDefault(state="{}", inputCols=[], passthrough=[])
        self._set(**self._input_kwargs)

    def _fit(self, df):
        keep = self.getOrDefault(self.passthrough)
        cols = [c for c in df.columns if c not in keep and c not in NOMINAL]
        return AlignModel(state=json.dumps({"columns": cols, "passthrough": keep}), inputCols=cols)


class ScalerModel(_StateModel):
    def _projection(self, df, state):
        out = {}
        for c, (centre, scale) in state["params"].items():
            if c in df.columns:
                out[c] = (F.col(c) - F.lit(centre)) / F.lit(scale)
        return df.withColumns(out) if out else df


class StandardScalerPop(_StateEstimator):
    """(x − mean) / population deviation; a zero deviation counts as 1."""
    model_class = ScalerModel

    def _statistics(self, df, cols):
        if not cols:
            return {"params": {}, "stats": {}}
        row = df.agg(*[F.avg(c).alias(f"{c}__m") for c in cols], *[F.stddev_pop(c).alias(f"{c}__s") for c in cols]).first()
        stats = {c: {"mean": row[f"{c}__m"], "std": row[f"{c}__s"]} for c in cols}
        return {"params": {c: [s["mean"] or 0.0, s["std"] if s["std"] else 1.0] for c, s in stats.items()},
                "stats": stats}


class RobustScalerIQR(_StateEstimator):
    """(x − median) / IQR with interpolated quartiles; a zero IQR counts as 1."""
    model_class = ScalerModel

    def _statistics(self, df, cols):
        if not cols:
            return {"params": {}, "stats": {}}
        row = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
        stats = {}
        for c in cols:
            q1, med, q3 = row[c] or (None, None, None)
            stats[c] = {"q1": q1, "median": med, "q3": q3, "iqr": (q3 - q1) if q1 is not None else None}
        return {"params": {c: [s["median"] or 0.0, s["iqr"] if s["iqr"] else 1.0] for c, s in stats.items()},
                "stats": stats}


# The pipeline -------------------------------------------------------------------

def feature_columns(frame: DataFrame) -> list[str]:
    return [c for c in frame.columns if c not in ID_COLUMNS + [LABEL, "split", "fold", "weight"]]


def numeric_feature_columns(frame: DataFrame) -> list[str]:
    return [c for c in feature_columns(frame)
            if isinstance(frame.schema[c].dataType, T.NumericType)]


def text_feature_columns(frame: DataFrame) -> list[str]:
    return [c for c in feature_columns(frame)
            if isinstance(frame.schema[c].dataType, (T.StringType, T.BooleanType))]


def preprocessing_pipeline(frame: DataFrame, scaled: bool = True, passthrough=(*ID_COLUMNS, LABEL),
                           assemble: bool = True, relative_error: float = 0.0) -> Pipeline:
    """The preprocessing pipeline for ``frame``'s columns (fit it on the training split)."""
    stages = [
        MissingIndicator(inputCols=feature_columns(frame)),
        MedianImputer(inputCols=numeric_feature_columns(frame), relativeError=relative_error),
        ModeImputer(inputCols=text_feature_columns(frame)),
        OrdinalEncoder(),
        OneHot(inputCols=NOMINAL),
        Align(passthrough=list(passthrough)),
    ]
    if scaled:
        stages += [StandardScalerPop(inputCols=STANDARD_SCALED), RobustScalerIQR(inputCols=ROBUST_SCALED)]
    if assemble:
        stages.append(_Assemble())
    return Pipeline(stages=stages)


class _Assemble(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Assembles the aligned matrix columns into ``features`` (the column list is fixed at fit)."""

    def _fit(self, df):
        cols = [c for c in df.columns if c not in (*ID_COLUMNS, LABEL, "split", "fold", "weight")]
        return VectorAssembler(inputCols=cols, outputCol=FEATURES_VECTOR, handleInvalid="keep")


def matrix_columns(model: PipelineModel) -> list[str]:
    """Ordered matrix column names of a fitted preprocessing pipeline."""
    for stage in model.stages:
        if isinstance(stage, AlignModel):
            return stage._state()["columns"]
    raise ValueError("no alignment step in the pipeline")


def fitted_state_report(model: PipelineModel) -> list[dict]:
    """Per column: fill value, missing flag, encoding, scaler and its statistics."""
    info: dict[str, dict] = {}

    def entry(c):
        return info.setdefault(c, {"column_name": c, "fill_value": None, "nulls_in_fit": None,
                                   "missing_flag": False, "encoding": None, "scaler": None,
                                   "centre": None, "scale": None})
    for stage in model.stages:
        if isinstance(stage, MissingIndicatorModel):
            for c in stage._state()["flagged"]:
                entry(c)["missing_flag"] = True
        elif isinstance(stage, (MedianImputerModel, ModeImputerModel)):
            s = stage._state()
            for c, v in s["fill"].items():
                entry(c)["fill_value"] = None if v is None else str(v)
                entry(c)["nulls_in_fit"] = s["nulls"].get(c)
        elif isinstance(stage, OrdinalEncoder):
            for c in stage._state()["orders"]:
                entry(c)["encoding"] = "ordinal"
        elif isinstance(stage, OneHotModel):
            for c in stage._state()["levels"]:
                entry(c)["encoding"] = "one_hot"
        elif isinstance(stage, ScalerModel):
            kind = "robust" if any("iqr" in v for v in stage._state()["stats"].values()) else "standard"
            for c, (centre, scale) in stage._state()["params"].items():
                e = entry(c)
                e["scaler"], e["centre"], e["scale"] = kind, float(centre), float(scale)
    return list(info.values())
