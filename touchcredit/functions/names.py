"""Channel name folding, to find spellings that split one channel's rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white space character, non-breaking spaces included.
_WHITE_SPACE = r"\p{IsWhite_Space}+"


def fold_channel_name(name: Column | str) -> Column:
    """White space runs become one plain space, ends are trimmed, case is folded."""
    c = F.col(name) if isinstance(name, str) else name
    spaced = F.regexp_replace(c, _WHITE_SPACE, " ")
    # Upper case spells out ligatures and joins letter variants; the dotless i is set aside, as it is a letter of its own.
    upper = F.replace(F.upper(F.translate(F.trim(spaced), "\u0131", "\ue000")), F.lit("\u1e9e"), F.lit("SS"))
    return F.translate(F.lower(upper), "\u03c2\ue000", "\u03c3\u0131")
