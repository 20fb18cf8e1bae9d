"""Remove high-risk messages from mailbox archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lurewatch.jobs.outputs import write_tables
from lurewatch.operators.mailbox_cleaning import rewrite_archives
from lurewatch.operators.mailboxes import split_blocks_losslessly
from lurewatch.schemas import UNREADABLE
from lurewatch.sources import catalog, discovery, files, storage
from lurewatch.sources.publish import new_staging_path, publish_folder
from lurewatch.sources.tables import is_table
from lurewatch.sources.weights import WeightsSource, read_weights


def clean_mbox(
    spark: SparkSession, source: str, output: str, weights: WeightsSource = None
) -> DataFrame:
    """Split each mailbox archive into a clean archive and an archive of high-risk messages.

    Files are written to `output/archives/clean` and `output/archives/quarantine`, named by
    `mbox_id`, and published only once all are complete. The input is never modified. `summary`
    lists their sizes and MD5 digests, `removed` the removed messages, and `quarantine` the
    unreadable archives.
    """
    factor_weights = read_weights(spark, weights)
    if is_table(spark, source):
        archives_df = catalog.read_checked(spark, source, "mbox_files")
        chunks_df = split_blocks_losslessly(
            archives_df.withColumn("block", lit(0)), of_uneven_size=True
        )
    else:
        chunks_df = split_blocks_losslessly(files.read_mbox_blocks(spark, source))
    target_path = f"{output}/archives"
    if f"{storage.qualify_path(spark, source)}/".startswith(
        f"{storage.qualify_path(spark, target_path)}/"
    ):
        raise ValueError(
            f"{source} would be replaced by the result; choose another output"
        )
    staging_path = new_staging_path(spark, target_path)
    for subdir in ("clean", "quarantine"):
        storage.make_folder(spark, f"{staging_path}/{subdir}")
    summary_df, removed_df = rewrite_archives(
        chunks_df, discovery.resolve_executor_uri(spark, staging_path), factor_weights
    )
    publish_folder(spark, staging_path, target_path)
    unreadable_df = summary_df.filter("message_count IS NULL").select("mbox_id", "path")
    return write_tables(
        output,
        summary=summary_df.filter("message_count IS NOT NULL"),
        removed=removed_df,
        quarantine=unreadable_df.withColumn("reason", lit(UNREADABLE)),
    )["summary"]
