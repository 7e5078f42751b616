"""Jobs of the research crawl catalogue over saved result and fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import research
from fleetgauge.session import materialize, scratch_dir
from fleetgauge.sources import sinks, store, tables


def normalize_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical final URL of every fetched page."""
    return research.normalize_urls(tables.fetched_pages(spark, source_dir))


def url_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """SHA-256 cache key of every requested URL."""
    return research.url_fingerprints(tables.fetched_pages(spark, source_dir))


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text and metadata of every fetched page with a body."""
    return research.extract_pages(tables.fetched_pages(spark, source_dir))


def evidence_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to twelve subject sentences per extracted page."""
    return research.page_evidence(extract_pages(spark, source_dir))


def classify_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category and authority of every extracted page."""
    return research.classify_sources(tables.fetched_pages(spark, source_dir))


def search_result_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result links of every saved search result page, in page order."""
    return research.search_result_links(tables.search_result_pages(spark, source_dir))


def unwrap_redirects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real and canonical target of every web result link."""
    return research.unwrap_redirects(search_result_links(spark, source_dir))


def merge_search_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per run and URL with its discovery rank and finding queries."""
    return research.merge_search_hits(unwrap_redirects(spark, source_dir))


def research_source_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's catalogue of up to 80 fetched sources."""
    return research.source_catalog(merge_search_hits(spark, source_dir),
                                   tables.fetched_pages(spark, source_dir))


def research_crawl_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run counts of queries, URLs and catalogued, unavailable and empty pages."""
    return research.crawl_summary(tables.search_result_pages(spark, source_dir),
                                  merge_search_hits(spark, source_dir),
                                  tables.fetched_pages(spark, source_dir))


def export_research_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each run's catalogue as JSON and CSV and the run summaries as
    JSON under a fresh export folder; return the catalogue as written to CSV."""
    merged = materialize(merge_search_hits(spark, source_dir), "search-hits")
    fetched = tables.fetched_pages(spark, source_dir)
    return sinks.export_sources(research.source_catalog(merged, fetched),
                                research.crawl_summary(tables.search_result_pages(spark, source_dir), merged, fetched),
                                scratch_dir(spark, "research-export"))


def build_evidence_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source of all crawls once, with its latest version and lost evidence, published."""
    versions = materialize(research.page_versions(tables.fetched_pages(spark, source_dir)), "page-versions")
    return store.publish_alone(research.evidence_base(versions), scratch_dir(spark, "research-tables"), "gold", "evidence_base")


# Reference SQL (DuckDB dialect) over the input tables; see plans/trips.py.

URL_FINGERPRINTS_SQL = "SELECT page_id, url, sha256(url) AS url_key FROM fetched_pages"
