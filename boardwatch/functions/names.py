"""Column expressions for cleaning, abbreviating and matching player names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for a board's player cell, such as "Player Note Ann Lee Bos - PG,SG 7:30 pm": the team
# and positions, the note link before the name, and everything after the name.
TEAM_POSITION = r"\w{2,3}\s-\s[A-Z,]+"
NOTE_PREFIX = r".+Notes?\s+"
TEAM_SUFFIX = r"\s\w{2,3}\s-.+"

TEAM_SEPARATOR = " - "


def _to_unicode_pattern(pattern: str) -> str:
    """Make a pattern's character classes Unicode-aware, since Java regexes default to ASCII."""
    return "(?U)" + pattern.replace(r"\w", r"[\p{L}\p{N}_]")


def extract_team_position(cell: Column) -> Column:
    """Extract the first ``Team - POS,POS`` match from a player cell, or null if there is none."""
    return F.regexp_substr(cell, F.lit(_to_unicode_pattern(TEAM_POSITION)))


def clean_player_name(cell: Column) -> Column:
    """Strip the note link, team, positions and game details from a single-line player cell."""
    # Anchor the regex to keep matching linear on long cells without a note.
    without_note = F.regexp_replace(cell, _to_unicode_pattern("^" + NOTE_PREFIX), "")
    return F.regexp_replace(without_note, _to_unicode_pattern(TEAM_SUFFIX), "")


def abbreviate_name(player: Column) -> Column:
    """Abbreviate a name to its first word and the initial of its second.

    For example, "Bo De Vries" becomes "Bo D.". Return null if there is no second word.
    """
    words = F.split(player, " ", 3)
    initial = F.nullif(F.substring(F.get(words, 1), 1, 1), F.lit(""))
    return F.concat(F.get(words, 0), F.lit(" "), initial, F.lit("."))


def extract_team(team_position: Column) -> Column:
    """Extract the team from a value like "Bos - PG,SG"."""
    return F.substring_index(team_position, TEAM_SEPARATOR, 1)


def extract_positions(team_position: Column) -> Column:
    """Extract distinct positions from a value like "Bos - PG,SG", or null without a separator."""
    positions_text = F.get(F.split(team_position, TEAM_SEPARATOR, 2), 1)
    return F.array_distinct(F.array_remove(F.split(positions_text, ","), ""))


def fold_spelling(name: Column) -> Column:
    """Lowercase ``name`` and strip accents. Uses Arrow, as Spark lacks Unicode decomposition."""

    @F.arrow_udf("string")
    def fold(names: pa.Array) -> pa.Array:
        decomposed = pc.utf8_normalize(names, "NFD")
        return pc.utf8_lower(pc.replace_substring_regex(decomposed, r"\p{M}", ""))

    return fold(name)
