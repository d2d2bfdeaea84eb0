"""Schema enforcement: cast rows to a declared schema and flag those that fail validation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.columns import required
from strongroom.functions.text import parse_as, storage_type, trim_to_null

REJECTED_FOR = "rejected_for"
RAW_TEXT = "raw_text"


@dataclass(frozen=True)
class DeclaredColumn:
    """A column definition in a declared schema. See `functions.text.parse_as` for the supported types."""

    name: str
    type: str
    required: bool = False

    @property
    def text(self) -> Column:
        """The source string column with surrounding spaces trimmed, or null if empty."""
        return trim_to_null(F.col(self.name))

    @property
    def parsed(self) -> Column:
        """The trimmed string parsed as the declared type, or null if it is missing or invalid."""
        return parse_as(self.text, self.type)


def to_schema_ddl(columns: Sequence[DeclaredColumn]) -> str:
    """Return the declared columns as a Spark DDL schema string."""
    return ", ".join(f"{column.name} {storage_type(column.type)}" for column in columns)


def conform_to_schema(df: DataFrame, columns: Sequence[DeclaredColumn]) -> DataFrame:
    """Select only the declared columns, in order, and cast them to their declared types.

    A null in a required column fails the job, because Parquet would not enforce the constraint.
    """

    def conform_column(column: DeclaredColumn) -> Column:
        value = F.col(column.name).cast(storage_type(column.type))
        return (required(value, column.name) if column.required else value).alias(
            column.name
        )

    return df.select(*map(conform_column, columns))


def parse_and_validate(
    raw_df: DataFrame, columns: Sequence[DeclaredColumn]
) -> DataFrame:
    """Parse string columns into their declared types without failing on bad records.

    Unparseable values become null. For rejected rows, `REJECTED_FOR` names the first column that is
    unparseable or required but missing, and `RAW_TEXT` holds the original values of all declared columns.
    """
    column_names = [column.name for column in columns]
    passthrough_columns = [name for name in raw_df.columns if name not in column_names]
    # The generator blocks predicate pushdown, so each field is parsed once regardless of downstream filters.
    parsed_columns = F.inline(
        F.array(F.struct(*(column.parsed.alias(column.name) for column in columns)))
    )
    typed_df = raw_df.select(
        parsed_columns, *passthrough_columns, F.struct(*column_names).alias(RAW_TEXT)
    )

    def get_rejection_reason(column: DeclaredColumn) -> Column:
        expects_value = (
            F.lit(column.required)
            | trim_to_null(F.col(RAW_TEXT)[column.name]).isNotNull()
        )
        return F.when(F.col(column.name).isNull() & expects_value, column.name)

    validated_df = typed_df.withColumn(
        REJECTED_FOR, F.coalesce(*map(get_rejection_reason, columns))
    )
    return validated_df.withColumn(
        RAW_TEXT, F.when(F.col(REJECTED_FOR).isNotNull(), F.col(RAW_TEXT))
    )
