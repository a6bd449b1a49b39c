"""Table reader and feature and target definitions for the housing study."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans.sql_parts import all_finite_sql
from fitloom.sources.tables import read_table
from fitloom.studies.regression import RegressionStudy

FEATURES = ("income", "house_age", "rooms", "bedrooms", "population")
NUMERIC_COLUMNS = (*FEATURES, "price")

STUDY = RegressionStudy("house_id", FEATURES, "price")

# Maps each truncated integer column to its source column, a neighbourhood average.
TRUNCATED_COLUMNS = {
    "whole_age": "house_age",
    "whole_rooms": "rooms",
    "whole_bedrooms": "bedrooms",
}


def read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses")


SPLIT_HOUSES_SQL = f"""(
    SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('42:' || house_id))
                        <= (3 * count(*) OVER () + 9) // 10 THEN 'test' ELSE 'train' END AS side
    FROM houses WHERE {all_finite_sql(NUMERIC_COLUMNS)})"""
