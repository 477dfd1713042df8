"""Column expressions, all built from Spark's own functions."""

from venuemart.functions.casts import to_date_lenient, to_int_lenient
from venuemart.functions.flags import (
    map_flag,
    parse_flag_map,
    present,
    token_to_bool,
    unquote_python_literal,
    yes_when_text,
)
from venuemart.functions.text import (
    char_length,
    count_tokens,
    first_chars,
    lower_text,
    python_dict_to_json,
)

__all__ = [
    "char_length",
    "count_tokens",
    "first_chars",
    "lower_text",
    "map_flag",
    "parse_flag_map",
    "present",
    "python_dict_to_json",
    "to_date_lenient",
    "to_int_lenient",
    "token_to_bool",
    "unquote_python_literal",
    "yes_when_text",
]
