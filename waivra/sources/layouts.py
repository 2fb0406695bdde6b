"""Policy master files whose column names change from file to file, read as one table.

Each file is read with its own columns; the sex column is looked for under its known
names, in their order, and product dimensions are dropped under any of theirs.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..errors import DataQualityError
from ..functions.text import SEX_COLUMNS, sex_column
from ..operators.model_points import drop_product_columns

#: The conformed master: what a file must hold, besides a column with the sex.
MASTER_SCHEMA = {
    "policy_number": "string", "extract_month": "date", "Status_Policy": "string", "Payment_Mode": "string",
    "Insured_Age_at_entry": "double", "Sex": "string", "Currency": "string", "issue_date": "date",
    "agent_code": "string", "remarks": "string", "loaded_at": "timestamp",
}


def conform_master(file: DataFrame, month: date) -> DataFrame:
    """One master file in the common layout; fails, naming ``month``, if it lacks a column."""
    found = sex_column(file.columns)
    if found is None:
        raise DataQualityError("sex_column_missing", 1, [str(month)], f"none of {', '.join(SEX_COLUMNS)}")
    # Spark doesn't tell names apart by case, so columns are taken by their place.
    places = {name: i for i, name in enumerate(file.columns)}
    own = file.toDF(*(f"c{i}" for i in range(len(places))))
    kept = {name for name in drop_product_columns(file).columns}
    sources = {name: found if name == "Sex" else name for name in MASTER_SCHEMA}
    missing = [name for name, source in sources.items() if source not in places or source not in kept]
    if missing:
        raise DataQualityError("missing_columns:policies", len(missing), missing, f"master file of {month}")
    return own.select(*(F.col(f"c{places[source]}").cast(MASTER_SCHEMA[name]).alias(name) for name, source in sources.items()))


def conform_masters(files: Mapping[date, DataFrame]) -> DataFrame:
    """All master files, by month, as one table; every row and value stays, repeats included."""
    return reduce(DataFrame.unionByName, [conform_master(file, month) for month, file in sorted(files.items())])


def load_masters(files: Mapping[date, DataFrame], path: str) -> DataFrame:
    """Write the conformed master to ``path``, partitioned by month, and read it back."""
    table = conform_masters(files)
    table.write.partitionBy("extract_month").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).select(*MASTER_SCHEMA)
