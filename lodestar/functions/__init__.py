"""Column expressions used by the models: NULL defaults, text cleaning, labels, JSON."""

from lodestar.functions.text import (
    concat_text,
    fold_name,
    id_label,
    null_default,
    replace_text,
    year_month,
)

__all__ = ["concat_text", "fold_name", "id_label", "null_default", "replace_text", "year_month"]
