"""Group listings that belong to the same business."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit

from hoplake.functions.text import url_site, usable_phone
from hoplake.operators.components import add_connected_groups, shared_value_edges


def group_listings_by_business(listings: DataFrame) -> DataFrame:
    """Return each listing's ``group_id`` and ``group_size``, linking transitively by shared phone or website."""
    contact_keys = array(
        concat(lit("phone "), usable_phone(col("cleaned_phone"))),
        concat(lit("site "), url_site("website_url")),
    )
    return add_connected_groups(
        listings.select("id"), "id", shared_value_edges(listings, "id", contact_keys)
    )
