"""Optional predefined risk factors based on a mail's addresses and attachments, not its text.

Their predicates are SQL strings, so an exported weights file also includes their definitions.
"""

from pyspark.sql import SparkSession

from lurewatch.factors import FactorRegistry
from lurewatch.sql_functions import register_text_functions

# Extensions of files that execute code or load a web page when opened.
ACTIVE_EXTENSIONS = (
    "bat",
    "exe",
    "htm",
    "html",
    "iso",
    "js",
    "lnk",
    "scr",
    "svg",
    "vbs",
)


def add_envelope_factors(
    spark: SparkSession, registry: FactorRegistry = FactorRegistry()
) -> FactorRegistry:
    """Add factors for Reply-To and Return-Path domain mismatches and active-content attachments."""
    register_text_functions(spark)
    like_patterns = ", ".join(f"'%.{extension}'" for extension in ACTIVE_EXTENSIONS)
    is_active = f"lower(file.filename) LIKE ANY ({like_patterns})"
    return (
        registry.add(
            "reply_mismatch", 20, "address_domain(reply_to) != address_domain(sender)"
        )
        .add(
            "return_mismatch",
            10,
            "address_domain(return_path) != address_domain(sender)",
        )
        .add("active_attachment", 15, f"exists(attachments, file -> {is_active})")
    )
