"""Column functions over Spark built-ins: decoders, parsers and small arithmetic."""

from starforge.functions.codes import (
    ARRIVAL_MODE_LABELS,
    ARRIVAL_MODE_OTHER,
    EPOCH,
    PLACEHOLDER_PREFIX,
    VISA_LABELS,
    VISA_OTHER,
    cast_date,
    cast_integer,
    coordinate_field,
    date_parts,
    day_span,
    decode,
    decode_arrival_mode,
    decode_visa,
    epoch_days_to_date,
    parse_latitude,
    parse_longitude,
    parse_mmddyyyy,
    percentage,
    placeholder_label,
    ratio,
    region_suffix,
    strip_quotes,
    trim_blanks,
    whole_number_text,
)

__all__ = [
    "ARRIVAL_MODE_LABELS",
    "ARRIVAL_MODE_OTHER",
    "EPOCH",
    "PLACEHOLDER_PREFIX",
    "VISA_LABELS",
    "VISA_OTHER",
    "cast_date",
    "cast_integer",
    "coordinate_field",
    "date_parts",
    "day_span",
    "decode",
    "decode_arrival_mode",
    "decode_visa",
    "epoch_days_to_date",
    "parse_latitude",
    "parse_longitude",
    "parse_mmddyyyy",
    "percentage",
    "placeholder_label",
    "ratio",
    "region_suffix",
    "strip_quotes",
    "trim_blanks",
    "whole_number_text",
]
