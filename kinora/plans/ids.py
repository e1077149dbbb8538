"""External-id resolution from the log of lookup responses.

A lookup is final when its status is 200: with an id it resolves the film, without one it
marks the film ``NOT_FOUND`` for good.  Any other status (rate limits, server errors, no
answer) leaves the film unresolved so that it is looked up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.operators.sequence import number_rows, running_total
from kinora.plans.api import result_elements
from kinora.plans.sqltext import API_ELEMENTS as _EL

NOT_FOUND = "NOT_FOUND"


def catalogue_ids(pages: DataFrame) -> DataFrame:
    """Distinct non-NULL film ids of the API pages."""
    return result_elements(pages, "id").select(F.col("id").alias("tmdb_id")) \
        .where(F.col("tmdb_id").isNotNull()).distinct()


def outcome(imdb_id) -> F.Column:
    """Value stored for a final response: its id, or NOT_FOUND when the id is NULL or empty."""
    return F.coalesce(F.nullif(F.col(imdb_id) if isinstance(imdb_id, str) else imdb_id,
                               F.lit("")), F.lit(NOT_FOUND))


def response_summary(responses: DataFrame) -> DataFrame:
    """Per film id: attempts, the first final response and the latest response.

    Responses are ordered by (responded_at, response_id).  One aggregation, combined
    map-side, so a film with millions of retries costs one row per input task.
    """
    first_final = F.min(F.when(F.col("status") == 200, F.struct(
        "responded_at", "response_id", "imdb_id")))
    latest = F.max(F.struct("responded_at", "response_id", "status"))
    return responses.groupBy("tmdb_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        first_final.alias("_final"), latest.alias("_latest"))


def resolve_external_ids(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per catalogue film: its external id (or NOT_FOUND, or NULL to retry), when it
    was decided and how many responses it had.  Responses for unknown ids are ignored."""
    ids = catalogue_ids(pages)
    summary = response_summary(responses)
    return ids.join(summary, "tmdb_id", "left").select(
        "tmdb_id",
        F.when(F.col("_final").isNotNull(), outcome(F.col("_final.imdb_id")))
         .alias("imdb_id_fetched"),
        F.col("_final.responded_at").alias("resolved_at"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_latest.status").alias("last_status"))


def retry_id_lookups(resolved: DataFrame) -> DataFrame:
    """Films still unresolved, with the status of their latest response."""
    return resolved.where(F.col("imdb_id_fetched").isNull()) \
                   .select("tmdb_id", "attempts", "last_status")


def resolution_progress(responses: DataFrame, batch_size: int = 100) -> DataFrame:
    """Successes per batch of ``batch_size`` responses (in response_id order) and cumulatively.

    A success is a final response with an id; NOT_FOUND outcomes are not successes.
    """
    numbered = number_rows(responses.select("response_id", "status", "imdb_id"),
                           ["response_id"], "_n")
    success = (F.col("status") == 200) & (F.coalesce(F.col("imdb_id"), F.lit("")) != "")
    batches = numbered.groupBy(((F.col("_n") - 1) / batch_size).cast("bigint") + 1) \
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_if(success).cast("bigint").alias("successes")) \
        .toDF("batch", "rows", "successes")
    return running_total(batches, ["batch"], "successes", "cumulative_successes")


# Reference SQL (DuckDB, tables as views under their names) ---------------------------------

RESOLVE_EXTERNAL_IDS_SQL = f"""
WITH c AS (SELECT DISTINCT r.id AS tmdb_id FROM ({_EL}) WHERE r.id IS NOT NULL),
f AS (SELECT tmdb_id, arg_min_null(imdb_id, (responded_at, response_id)) AS imdb_id,
             arg_min(responded_at, (responded_at, response_id)) AS resolved_at
      FROM id_responses WHERE status = 200 GROUP BY tmdb_id),
a AS (SELECT tmdb_id, count(*) AS attempts FROM id_responses GROUP BY tmdb_id)
SELECT c.tmdb_id,
       CASE WHEN f.tmdb_id IS NOT NULL THEN coalesce(nullif(f.imdb_id, ''), 'NOT_FOUND') END
         AS imdb_id_fetched,
       f.resolved_at, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts
FROM c LEFT JOIN f USING (tmdb_id) LEFT JOIN a USING (tmdb_id)
"""

RETRY_ID_LOOKUPS_SQL = f"""
WITH c AS (SELECT DISTINCT r.id AS tmdb_id FROM ({_EL}) WHERE r.id IS NOT NULL),
f AS (SELECT DISTINCT tmdb_id FROM id_responses WHERE status = 200),
a AS (SELECT tmdb_id, count(*) AS attempts,
             arg_max_null(status, (responded_at, response_id)) AS last_status
      FROM id_responses GROUP BY tmdb_id)
SELECT c.tmdb_id, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts, a.last_status
FROM c LEFT JOIN a USING (tmdb_id) WHERE c.tmdb_id NOT IN (SELECT tmdb_id FROM f)
"""

RESOLUTION_PROGRESS_SQL = """
WITH n AS (SELECT (row_number() OVER (ORDER BY response_id) - 1) // 100 + 1 AS batch,
                  status = 200 AND coalesce(imdb_id, '') <> '' AS ok FROM id_responses),
b AS (SELECT batch, count(*) AS rows, count(*) FILTER (WHERE ok) AS successes
      FROM n GROUP BY batch)
SELECT CAST(batch AS BIGINT) AS batch, CAST(rows AS BIGINT) AS rows,
       CAST(successes AS BIGINT) AS successes,
       CAST(sum(successes) OVER (ORDER BY batch) AS BIGINT) AS cumulative_successes
FROM b
"""
