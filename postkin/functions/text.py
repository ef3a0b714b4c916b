"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space and the separators U+001C to U+001F. Spark's built-in `trim` removes only U+0020.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))
