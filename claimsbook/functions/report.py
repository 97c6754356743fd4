"""Report text: formatted tax ids and Brazilian currency amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsbook.functions.tax_id import digits

NO_BREAK_SPACE = " "


def tax_id_text(c: Column) -> Column:
    """First 14 digits as ``NN.NNN.NNN/NNNN-NN``; shorter ids as bare digits; NULL as ''."""
    d = F.substring(digits(c), 1, 14)
    formatted = F.regexp_replace(d, r"^([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})([0-9]{2})$", "$1.$2.$3/$4-$5")
    return F.coalesce(formatted, F.lit(""))


def money_text(c: Column) -> Column:
    """``R$`` + no-break space + amount with '.' thousands and ',' decimals; '-' for NULL.

    A negative amount gets a leading '-' before ``R$``.
    """
    body = F.translate(F.format_number(F.abs(c), 2), ",.", ".,")
    text = F.concat(F.lit("R$" + NO_BREAK_SPACE), body)
    return F.when(c.isNull(), F.lit("-")).when(c < 0, F.concat(F.lit("-"), text)).otherwise(text)
