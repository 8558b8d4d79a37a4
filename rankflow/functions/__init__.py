"""Built-in Spark column expressions shared by the operators."""
from rankflow.functions.ids import canonical_id
from rankflow.functions.text import decimal_or_null, format_rank, token_pairs, tokens

__all__ = [
    "canonical_id",
    "decimal_or_null",
    "format_rank",
    "token_pairs",
    "tokens",
]
