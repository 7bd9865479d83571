"""DataFrame operators: row filters, aggregates, orderings and approximate summaries."""

from canvass.operators.aggregate import category_share, count_matching, group_mean, min_group_size, value_counts
from canvass.operators.order import (
    key_order,
    top_k_with_place,
    order_by_key,
    order_by_value,
    top_k,
    top_k_per_group,
    value_order,
    with_distributed_place_in_group,
    with_distributed_total_in_group,
    with_global_place,
    with_place_in_group,
)
from canvass.operators.rows import (
    drop_header_rows,
    drop_missing,
    drop_respondent_headers,
    explode_answers,
    filter_cohort,
    is_header_row,
    select_positions,
)

__all__ = [
    "category_share",
    "count_matching",
    "drop_header_rows",
    "drop_missing",
    "drop_respondent_headers",
    "explode_answers",
    "filter_cohort",
    "group_mean",
    "is_header_row",
    "key_order",
    "min_group_size",
    "order_by_key",
    "order_by_value",
    "select_positions",
    "top_k",
    "top_k_per_group",
    "top_k_with_place",
    "value_counts",
    "value_order",
    "with_distributed_place_in_group",
    "with_distributed_total_in_group",
    "with_global_place",
    "with_place_in_group",
]
