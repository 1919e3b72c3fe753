"""Queries for plate spelling variants and the vehicle mention graph."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import graphs, vehicles
from platewatch.queries.common import WHITESPACE_PATTERN, sql_vehicle
from platewatch.sources.tables import read_table

_PLATE_PATTERN = f"[A-Z]{{2,3}}{WHITESPACE_PATTERN}*[0-9]{{1,5}}[A-Z]*"
_WITH_VEHICLE = f"""
    SELECT *, {sql_vehicle("license_plate")} AS vehicle FROM reports WHERE vehicle <> ''
"""


def vehicle_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles reported under multiple spellings of the same plate."""
    return vehicles.find_vehicle_spellings(read_table(spark, data_dir, "reports"))


VEHICLE_SPELLINGS_SQL = f"""
WITH plates AS (SELECT vehicle, license_plate, count(*) AS n FROM ({_WITH_VEHICLE}) GROUP BY 1, 2)
SELECT vehicle, count(*) AS spellings, sum(n)::BIGINT AS report_count,
       first(license_plate ORDER BY n DESC, license_plate) AS main_spelling, max(n) AS main_count
FROM plates GROUP BY 1 HAVING spellings > 1
"""


def plate_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rarely reported plates that are likely typos of frequently reported ones."""
    return vehicles.find_plate_typo_candidates(read_table(spark, data_dir, "reports"))


PLATE_TYPO_CANDIDATES_SQL = f"""
WITH counted AS (SELECT vehicle, count(*) AS n FROM ({_WITH_VEHICLE}) GROUP BY 1)
SELECT rare.vehicle, rare.n AS report_count,
       first(common.vehicle ORDER BY common.n DESC, common.vehicle) AS likely_vehicle,
       max(common.n) AS likely_count
FROM counted rare JOIN counted common
    ON common.n >= 5 * rare.n AND levenshtein(rare.vehicle, common.vehicle) = 1
GROUP BY 1, 2
"""


def plate_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges from each reported vehicle to the other plates mentioned in its comments."""
    return vehicles.compute_plate_mentions(read_table(spark, data_dir, "reports"))


PLATE_MENTIONS_SQL = f"""
WITH known AS ({_WITH_VEHICLE}), named AS (
    SELECT id, vehicle, report_date,
           {sql_vehicle(f"unnest(regexp_extract_all(comment_text, '{_PLATE_PATTERN}'))")}
               AS mentioned_vehicle
    FROM known
)
SELECT vehicle, mentioned_vehicle, count(DISTINCT id) AS mentions,
       min(report_date) AS first_mention,
       (SELECT count(*) FROM known WHERE known.vehicle = mentioned_vehicle) AS mentioned_reports
FROM named WHERE vehicle <> mentioned_vehicle GROUP BY 1, 2
"""


def mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the vehicle mention graph."""
    return graphs.mention_groups(read_table(spark, data_dir, "reports"))


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by PageRank-style centrality in the mention graph."""
    return graphs.mention_rank(read_table(spark, data_dir, "reports"))
