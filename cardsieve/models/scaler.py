"""Standard scaler that also defines a model's input signature."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.numbers import is_finite
from cardsieve.functions.sql_text import double_literal, quoted, text_literal
from cardsieve.operators.columns import numeric_columns
from cardsieve.operators.moments import column_moments
from cardsieve.sources.files import FileSystem


class SignatureError(ValueError):
    """Raised when a required model input is missing or non-numeric."""


def scaled_column_name(feature: str) -> str:
    """Return the name of a feature's standardized column."""
    return f"z_{feature}"


@dataclass(frozen=True)
class ModelInput:
    """A feature's name, data type, mean and population standard deviation at training time."""

    feature: str
    data_type: str
    mean: float
    std: float

    @property
    def scale(self) -> float:
        """The scaling divisor: the standard deviation, or 1 for a constant feature."""
        return self.std or 1.0

    @property
    def standardized(self) -> str:
        centred_expr = f"double({quoted(self.feature)}) - {double_literal(self.mean)}"
        return f"({centred_expr}) / {double_literal(self.scale)}"


@dataclass(frozen=True)
class Scaler:
    """A model's ordered input features and their standardization statistics."""

    inputs: tuple[ModelInput, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit in one pass using population standard deviation (MLlib's scaler uses sample)."""
        moments_df = column_moments(df, features, deviation="stddev_pop")
        return cls(
            tuple(
                ModelInput(
                    name, df.schema[name].dataType.typeName(), mean or 0.0, std or 0.0
                )
                for name, mean, std in moments_df.select(
                    "column_name", "mean", "std"
                ).collect()
            )
        )

    @classmethod
    def from_records(cls, records: Iterable[Mapping]) -> "Scaler":
        return cls(tuple(ModelInput(**record) for record in records))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls.from_records(FileSystem(spark, path).read_json(path))

    def records(self) -> list[dict]:
        return [asdict(spec) for spec in self.inputs]

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystem(spark, path).create_json(path, self.records())

    @property
    def features(self) -> list[str]:
        return [spec.feature for spec in self.inputs]

    @property
    def z_columns(self) -> list[str]:
        return [scaled_column_name(feature) for feature in self.features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardized column."""
        passthrough_columns = [
            quoted(name) for name in df.columns if name not in self.features
        ]
        scaled_exprs = [
            f"{spec.standardized} AS {quoted(scaled_column_name(spec.feature))}"
            for spec in self.inputs
        ]
        return df.selectExpr(*passthrough_columns, *scaled_exprs)

    def require_inputs(self, df: DataFrame) -> None:
        """Fail fast with ``SignatureError`` if an input column is missing or non-numeric."""
        available = numeric_columns(df)
        if missing := [
            feature for feature in self.features if feature not in available
        ]:
            raise SignatureError(
                f"the model needs these numeric columns: {', '.join(missing)}"
            )

    def signature_report(self, df: DataFrame) -> DataFrame:
        """Check each input's data type and count its missing or non-finite values."""
        actual_types = {field.name: field.dataType.typeName() for field in df.schema}
        finite_checks = {
            feature: (
                is_finite(f"try_cast({quoted(feature)} AS double)")
                if feature in actual_types
                else "false"
            )
            for feature in self.features
        }
        input_structs = ", ".join(
            f"""struct({text_literal(spec.feature)} AS feature, {i} AS input_pos,
                {text_literal(spec.data_type)} AS data_type,
                {actual_types.get(spec.feature) == spec.data_type} AS type_ok, count(*) AS n_rows,
                count_if(NOT {finite_checks[spec.feature]}) AS missing_rows)"""
            for i, spec in enumerate(self.inputs)
        )
        unscorable_expr = (
            f"count_if(NOT ({' AND '.join(finite_checks.values())})) AS unscorable_rows"
        )
        return (
            df.selectExpr(f"array({input_structs}) AS inputs", unscorable_expr)
            .selectExpr("inline(inputs)", "unscorable_rows")
            .selectExpr("*", "type_ok AND missing_rows = 0 AS passed")
        )
