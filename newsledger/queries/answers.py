"""Audit queries for the search service's answers."""

from pyspark.sql import DataFrame, SparkSession

from newsledger.operators import answer_audits
from newsledger.sources.inputs import read_table, read_tables


def misread_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answers that were likely misclassified (wrongly accepted as news or wrongly rejected), with the reason."""
    return answer_audits.find_misclassified_answers(
        read_table(spark, data_dir, "search_responses")
    )


def boilerplate_answers(
    spark: SparkSession, data_dir: str, min_features: int = 5
) -> DataFrame:
    """Return boilerplate candidates: texts accepted as news for at least ``min_features`` distinct features."""
    return answer_audits.find_boilerplate_answers(
        read_table(spark, data_dir, "search_responses"), min_features
    )


def repeated_paid_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per run and feature, the redundant paid calls made after a successful answer."""
    return answer_audits.repeated_calls(read_table(spark, data_dir, "search_responses"))


def cited_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the websites cited in answers and how often each appears in an answer accepted as news."""
    return answer_audits.summarize_cited_sources(
        read_table(spark, data_dir, "search_responses")
    )


def news_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each feature's current news to its originating call and source URLs, flagging news with no known source."""
    tables = read_tables(
        spark, data_dir, "feature_changes", "search_responses", "car_features"
    )
    return answer_audits.trace_news_provenance(*tables)
