"""Column functions shared by the operators: date text parsing, customer type
normalisation, money, keyed randomness and fuzzy string scores. All return
built-in Column expressions, so they stay inside whole-stage code generation."""

from storeline.functions.columns import (
    clean_label,
    cust_type,
    keyed_normal,
    keyed_uniform,
    order_value,
    parse_date_text,
    run_order,
)

__all__ = ["clean_label", "cust_type", "keyed_normal", "keyed_uniform", "order_value",
           "parse_date_text", "run_order"]
