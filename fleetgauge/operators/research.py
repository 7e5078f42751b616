"""Evidence mining over saved search result pages and fetched web pages.

A crawl run searches a list of queries, keeps the first hits of each result
page, fetches the pages those hits point to, and catalogues every page that
came back with a body: its metadata, a source class, the queries that found
it and the sentences that mention the subject.  Here the crawl's inputs are
tables (saved result pages, cached fetches) and every step is a Spark job
over them: runs, result pages and fetched pages are all processed in
parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetgauge.functions import html, urls

# Substring → (category, authority) rules, checked in this order on the
# lower-cased URL and title; the first rule found decides.
SOURCE_RULES = [
    ("amlegal.com", "code", "regulatory"),
    ("municode.com", "code", "regulatory"),
    ("municipal code", "code", "regulatory"),
    ("ordinance", "code", "regulatory"),
    ("data.cityofchicago.org", "portal", "data-provider"),
    ("cityofchicago.org", "city", "official"),
    ("ilga.gov", "state", "official"),
    ("illinois.gov", "state", "official"),
    (".gov", "state", "official"),
    (".edu", "academic", "secondary"),
    ("journal", "academic", "secondary"),
    ("study", "academic", "secondary"),
    ("research", "academic", "secondary"),
    ("yellowcab", "company", "primary-industry"),
    ("flashcab", "company", "primary-industry"),
    ("checker", "company", "primary-industry"),
    ("taxi association", "association", "primary-industry"),
    ("cab association", "association", "primary-industry"),
    ("bacta", "association", "primary-industry"),
    ("taxicabmagazine", "industry", "secondary"),
    ("taxi industry", "industry", "secondary"),
    ("reddit.com", "forum", "anecdotal"),
    ("forum.", "forum", "anecdotal"),
    ("blog.", "forum", "anecdotal"),
    ("nytimes", "news", "tertiary"),
    ("chicagotribune", "news", "tertiary"),
    ("suntimes", "news", "tertiary"),
    ("chicagosuntimes", "news", "tertiary"),
    ("bloomberg", "news", "tertiary"),
    ("reuters", "news", "tertiary"),
    ("patch.com", "news", "tertiary"),
    ("wttw", "news", "tertiary"),
    ("blockclubchicago", "news", "tertiary"),
    ("abc7", "news", "tertiary"),
    ("cbs", "news", "tertiary"),
    ("wbez", "news", "tertiary"),
    ("chicagobusiness", "news", "tertiary"),
    ("crains", "news", "tertiary"),
]
# Sentences worth keeping: "shift" at a word start, or any of the other
# subject words anywhere (so "please" matches "lease").
EVIDENCE_PATTERN = r"(?iU)\bshift|hour|medallion|chauffeur|bacp|lease"
# A sentence ends at . ! or ? followed by whitespace and a capital letter.
SENTENCE_BREAK = r"(?U)(?<=[.!?])[\s\x1c-\x1f]+(?=[A-Z])"
REDIRECT_PARAM = "uddg"
RESULT_CLASS = "result__a"

# Meta keys that carry a publication date.
DATE_META_KEYS = ["article:published_time", "og:published_time", "og:updated_time",
                  "date", "date-published", "pubdate"]
# Unicode whitespace as Python's str.isspace() defines it.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

CATALOG_COLUMNS = [
    "run_id", "discovery_rank", "url", "final_url", "title", "meta_description",
    "publication_date_hint", "fetch_timestamp_utc", "cached", "http_status",
    "source_category", "authority_level", "search_query_found_for", "evidence_passages",
]


# Pages ----------------------------------------------------------------------

def normalize_urls(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "final_url", urls.normalize_url("final_url").alias("normalized_url"))


def url_fingerprints(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", urls.url_fingerprint("url").alias("url_key"))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def page_fields(html_col: Column) -> Column:
    """``struct<text, title, meta_description, publication_date_hint>`` of an
    HTML document.

    text: the visible runs joined by spaces with whitespace collapsed; title:
    the first run inside the first title element (a later one may name an
    icon); description: content of the first ``description`` meta with
    non-empty content; date hint: content of the last meta keyed by one of
    ``DATE_META_KEYS``; '' when absent.  A meta's key is its name or, when that
    is missing or empty, its property.
    """
    parts = html.page_parts(html_col)
    runs = parts["runs"]
    metas = F.transform(parts["metas"], lambda m: F.struct(
        F.lower(F.coalesce(F.nullif(m["name"], F.lit("")), m["property"], F.lit(""))).alias("key"),
        strip_whitespace(F.coalesce(m["content"], F.lit(""))).alias("content")))
    text = F.trim(F.regexp_replace(F.array_join(F.transform(runs, lambda r: r["text"]), " "), WHITESPACE_RUN, " "))
    title = F.get(F.filter(runs, lambda r: r["title_no"] == 1), 0)["text"]
    description = F.get(F.filter(metas, lambda m: (m["key"] == "description") & (m["content"] != "")), 0)["content"]
    dated = F.filter(metas, lambda m: m["key"].isin(*DATE_META_KEYS))
    hint = F.when(F.size(dated) > 0, F.element_at(dated, -1)["content"])
    return F.struct(text.alias("text"), F.coalesce(title, F.lit("")).alias("title"),
                    F.coalesce(description, F.lit("")).alias("meta_description"),
                    F.coalesce(hint, F.lit("")).alias("publication_date_hint"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Visible text, title, meta description and date hint of every page
    with a non-empty body."""
    with_body = pages.where(F.col("html").isNotNull() & (F.col("html") != ""))
    return with_body.select("page_id", page_fields(F.col("html")).alias("_p")).select(
        "page_id", "_p.text", "_p.title", "_p.meta_description", "_p.publication_date_hint")


def evidence_passages(text: Column, title: Column, description: Column, n: int = 12,
                      chars: int = 400, pattern: str = EVIDENCE_PATTERN) -> Column:
    """Up to ``n`` matching sentences of description + title + text, each
    whitespace-collapsed, trimmed and cut to ``chars`` characters."""
    s = F.when(title != "", F.concat(title, F.lit(". "), text)).otherwise(text)
    s = F.when(description != "", F.concat(description, F.lit(". "), s)).otherwise(s)
    sentences = F.split(s, SENTENCE_BREAK)
    hits = F.filter(sentences, lambda x: x.rlike(pattern))
    cut = F.transform(hits, lambda x: F.substring(F.trim(F.regexp_replace(x, WHITESPACE_RUN, " ")), 1, chars))
    return F.slice(F.filter(cut, lambda x: x != ""), 1, n)


def page_evidence(extracted: DataFrame) -> DataFrame:
    return extracted.select("page_id", evidence_passages(F.col("text"), F.col("title"),
                                                         F.col("meta_description")).alias("evidence_passages"))


def source_class(url: Column, title: Column) -> tuple[Column, Column]:
    """(category, authority) of a source from its URL and title."""
    u, t = F.lower(F.coalesce(url, F.lit(""))), F.lower(F.coalesce(title, F.lit("")))
    company_title = t.contains("company") & (t.contains("taxi") | t.contains("cab"))
    cat, auth = None, None
    for needle, category, authority in SOURCE_RULES:
        hit = u.contains(needle) | t.contains(needle)
        cat = F.when(hit, F.lit(category)) if cat is None else cat.when(hit, F.lit(category))
        auth = F.when(hit, F.lit(authority)) if auth is None else auth.when(hit, F.lit(authority))
    chicago = u.contains("chicago") | t.contains("chicago")
    category = F.when(cat.isNull(), F.when(chicago, "portal").otherwise("other")) \
        .when(company_title, "company").otherwise(cat)
    authority = F.when(auth.isNull(), F.when(chicago, "secondary").otherwise("tertiary")) \
        .when(company_title, "primary-industry").otherwise(auth)
    return category, authority


def classify_sources(pages: DataFrame) -> DataFrame:
    """Category and authority of every page with a body, from its requested
    URL and extracted title (the URL is carried through extraction, so no
    join is needed)."""
    with_body = pages.where(F.col("html").isNotNull() & (F.col("html") != ""))
    titled = with_body.select("page_id", "url", page_fields(F.col("html"))["title"].alias("title"))
    category, authority = source_class(F.col("url"), F.col("title"))
    return titled.select("page_id", category.alias("source_category"), authority.alias("authority_level"))


# Search hits ----------------------------------------------------------------

def search_result_links(result_pages: DataFrame, css_class: str = RESULT_CLASS) -> DataFrame:
    """One row per result anchor (class containing ``css_class``) with a
    non-empty href, numbered in page order; title is the anchor's text."""
    hits = F.filter(html.page_anchors("html"), lambda a: F.coalesce(
        a["class"].contains(css_class) & (a["href"] != ""), F.lit(False)))
    links = result_pages.select("result_page_id", "run_id", "query_seq", "search_query",
                                F.posexplode(hits).alias("_pos", "_l"))
    return links.select("result_page_id", "run_id", "query_seq", "search_query",
                        (F.col("_pos") + 1).cast("bigint").alias("position"),
                        strip_whitespace(F.col("_l.text")).alias("title"), F.col("_l.href").alias("href"))


def unwrap_redirects(links: DataFrame, param: str = REDIRECT_PARAM) -> DataFrame:
    """Each hit's real target (the redirect parameter, decoded twice, else the
    href) and its canonical form; only http(s) targets are kept."""
    target = F.coalesce(urls.percent_decode(urls.query_parameter("href", param)), F.col("href"))
    resolved = links.withColumn("target_url", target)
    web = resolved.where(F.col("target_url").startswith("http://") | F.col("target_url").startswith("https://"))
    return web.select("result_page_id", "run_id", "query_seq", "search_query", "position", "target_url",
                      urls.normalize_url("target_url").alias("normalized_url"))


def merge_search_hits(resolved: DataFrame, per_query: int = 8) -> DataFrame:
    """One row per (run, URL) with its discovery rank and finding queries.

    Each result page contributes its first ``per_query`` resolved hits; a
    run's hits are ordered by query then position.  Queries per URL are
    collected as (first position, query) pairs and sorted, which bounds the
    list by the number of queries in a run.
    """
    firsts = Window.partitionBy("result_page_id").orderBy("position")
    kept = (resolved.withColumn("_n", F.row_number().over(firsts)).where(F.col("_n") <= per_query)
            .where(F.col("normalized_url").isNotNull()))
    per_query_url = kept.groupBy("run_id", F.col("normalized_url").alias("url"), "search_query").agg(
        F.min(F.struct("query_seq", "position", "result_page_id")).alias("_first"))
    per_url = per_query_url.groupBy("run_id", "url").agg(
        F.min("_first").alias("_first"),
        F.array_sort(F.collect_list(F.struct(F.col("_first").alias("k"), F.col("search_query").alias("q"))))
        .alias("_qs"))
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy("_first", "url"))
    return per_url.select("run_id", "url", rank.cast("bigint").alias("discovery_rank"),
                          F.transform("_qs", lambda x: x["q"]).alias("queries"))


# Catalogue ------------------------------------------------------------------

def _walk(merged: DataFrame, fetched: DataFrame) -> DataFrame:
    """Merged URLs with their fetch (earliest, then smallest page id),
    availability, and the running count of catalogued pages.

    Only fetch metadata and a has-body flag travel through the grouping and
    the per-run window; page bodies stay where they are read.
    """
    meta = fetched.select(
        "run_id", "url", "fetched_at", "page_id", "final_url", "http_status", "cached",
        (F.col("html").isNotNull() & (F.col("html") != "")).alias("has_body"))
    first_fetch = meta.groupBy("run_id", "url").agg(
        F.min(F.struct("fetched_at", "page_id", "final_url", "http_status", "cached", "has_body")).alias("f"))
    walked = merged.join(first_fetch, ["run_id", "url"], "left")
    order = Window.partitionBy("run_id").orderBy("discovery_rank")
    return walked.withColumns({
        "_has_fetch": F.col("f").isNotNull(), "_has_body": F.coalesce(F.col("f.has_body"), F.lit(False)),
    }).withColumn("_taken_so_far", F.sum(F.col("_has_body").cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def source_catalog(merged: DataFrame, fetched: DataFrame, max_pages: int = 80) -> DataFrame:
    """Each run's catalogue: the first ``max_pages`` URLs in discovery order
    whose fetch returned a body, with metadata, class, queries and evidence.

    The walk decides which pages are taken from metadata alone; one join on
    page id then fetches the taken pages' bodies, and only those are parsed.
    """
    walk = _walk(merged, fetched)
    taken = walk.where(F.col("_has_body") & (F.col("_taken_so_far") <= max_pages))
    taken = taken.withColumn("page_id", F.col("f.page_id"))
    parsed = taken.join(fetched.select("page_id", "html"), "page_id").withColumn("_p", page_fields(F.col("html")))
    category, authority = source_class(F.col("url"), F.col("_p.title"))
    return parsed.select(
        "run_id", "discovery_rank", "url",
        F.col("f.final_url").alias("final_url"),
        F.col("_p.title").alias("title"), F.col("_p.meta_description").alias("meta_description"),
        F.col("_p.publication_date_hint").alias("publication_date_hint"),
        F.col("f.fetched_at").alias("fetch_timestamp_utc"),
        F.col("f.cached").alias("cached"), F.col("f.http_status").alias("http_status"),
        category.alias("source_category"), authority.alias("authority_level"),
        F.col("queries").alias("search_query_found_for"),
        evidence_passages(F.col("_p.text"), F.col("_p.title"), F.col("_p.meta_description"))
        .alias("evidence_passages"),
    )


def crawl_summary(result_pages: DataFrame, merged: DataFrame, fetched: DataFrame,
                  max_pages: int = 80) -> DataFrame:
    """Per run: queries run, URLs seen, pages catalogued, URLs walked before
    the cap without a fetch or with an empty body, and whether the cap cut
    the walk short."""
    walk = _walk(merged, fetched)
    # A URL is walked unless the cap was already reached by earlier URLs.
    before = F.col("_taken_so_far") - F.col("_has_body").cast("int")
    walked = before < max_pages
    per_run = walk.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("urls_seen"),
        F.count_if(walked & F.col("_has_body")).alias("pages_fetched"),
        F.count_if(walked & ~F.col("_has_fetch")).alias("pages_unavailable"),
        F.count_if(walked & F.col("_has_fetch") & ~F.col("_has_body")).alias("pages_empty"),
        F.count_if(~walked).alias("_unwalked"),
    )
    runs = result_pages.groupBy("run_id").agg(F.count(F.lit(1)).alias("queries_run"))
    joined = runs.join(per_run, "run_id", "left")
    fetched_n = F.coalesce(F.col("pages_fetched"), F.lit(0)).cast("bigint")
    return joined.select(
        "run_id", F.col("queries_run").cast("bigint").alias("queries_run"),
        F.coalesce("urls_seen", F.lit(0)).cast("bigint").alias("urls_seen"),
        fetched_n.alias("pages_fetched"),
        F.coalesce("pages_unavailable", F.lit(0)).cast("bigint").alias("pages_unavailable"),
        F.coalesce("pages_empty", F.lit(0)).cast("bigint").alias("pages_empty"),
        ((fetched_n == max_pages) & (F.coalesce("_unwalked", F.lit(0)) > 0)).alias("cap_hit"),
    )


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """Catalogue rows with the queries joined by `` | `` and the passages by
    `` || `` (empty text for an empty list), as written to CSV."""
    return catalog.withColumns({
        "search_query_found_for": F.array_join("search_query_found_for", " | "),
        "evidence_passages": F.array_join("evidence_passages", " || "),
    })


# Evidence base ---------------------------------------------------------------

def page_versions(pages: DataFrame) -> DataFrame:
    """Every fetch with a body: its source class, evidence and a fingerprint of its text."""
    with_body = pages.where(F.col("html").isNotNull() & (F.col("html") != ""))
    read = with_body.select("url", "page_id", "run_id", "fetched_at", page_fields(F.col("html")).alias("_p"))
    category, authority = source_class(F.col("url"), F.col("_p.title"))
    return read.select(
        "url", "page_id", "run_id", "fetched_at", F.col("_p.title").alias("title"), category.alias("source_category"),
        authority.alias("authority_level"), F.sha2("_p.text", 256).alias("text_key"),
        evidence_passages(F.col("_p.text"), F.col("_p.title"), F.col("_p.meta_description")).alias("evidence_passages"))


def evidence_base(versions: DataFrame) -> DataFrame:
    """Each source once, over all runs: its latest version and the evidence it has since lost.

    ``versions`` comes from ``page_versions`` and is read twice.  A source is a URL; its latest
    fetch has the latest ``fetched_at``, then the largest ``page_id``.  A passage is lost if the
    last fetch that has it is not the source's latest, so passages are never compared
    pair by pair, and a source fetched in every run is combined before the shuffle.
    """
    fetch = F.struct("fetched_at", "page_id")
    shown = ["page_id", "title", "source_category", "authority_level", "evidence_passages"]
    sources = versions.groupBy("url").agg(
        F.max(fetch).alias("latest"), F.max_by(F.struct(*shown), fetch).alias("shown"), F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    distinct = versions.select("url", F.inline(F.array(
        F.struct(F.lit("run").alias("kind"), F.col("run_id").cast("string").alias("value")), F.struct(F.lit("text").alias("kind"), F.col("text_key").alias("value"))))).distinct()
    counts = distinct.groupBy("url").agg(F.count_if(F.col("kind") == "run").alias("runs"), F.count_if(F.col("kind") == "text").alias("versions"))
    last_seen = versions.select("url", fetch.alias("fetch"), F.explode("evidence_passages").alias("passage")).groupBy(
        "url", "passage").agg(F.max("fetch").alias("seen"))
    lost = last_seen.join(sources.select("url", "latest"), "url").where(F.col("seen") != F.col("latest")).groupBy("url").agg(
        F.array_sort(F.collect_list("passage")).alias("lost_passages"))
    return sources.join(counts, "url").join(lost, "url", "left").select(
        "url", "shown.page_id", "shown.title", "shown.source_category", "shown.authority_level", "runs", "fetches",
        "first_fetched_at", "last_fetched_at", "versions", "shown.evidence_passages",
        F.coalesce("lost_passages", F.array().cast("array<string>")).alias("lost_passages"))
