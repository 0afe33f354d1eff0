"""Entity resolution for player names across boards, listings and ledgers.

All matching uses equi-joins on distinct mentions, so its cost scales with the number of spellings
rather than rows:

1. Spellings are normalized (case, accents, whitespace) and stripped of text appended by the page.
2. A name identifies one player, unless a board shows it on two teams at once. Such namesakes are
   disambiguated by team and tracked across trades.
3. Listings have no team, so namesakes remain ambiguous there.
4. A ledger's short name maps to the players in its league's listings that abbreviate to it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.names import abbreviate_name, fold_spelling, extract_team
from boardwatch.operators.free_agents import meets_share_threshold
from boardwatch.operators.graphs import connected_components
from boardwatch.operators.skew import lookup
from boardwatch.rules import FreeAgentRule
from boardwatch.session import materialize

# Matches a possible two-word name followed by text that, unlike a name, ends in two words
# starting with a lowercase letter.
_TRAILING_NOTE_PATTERN = r"^\S+ \S+ (?:.* )?\p{Ll}\S* \p{Ll}\S*$"

# The playing positions at the end of a cell such as "Ann LeeBosPG, SG", and the possible lengths
# of the team code before them.
POSITION_SUFFIX_PATTERN = r"(?:PG|SG|SF|PF|C)(?:, ?(?:PG|SG|SF|PF|C))*$"
TEAM_CODE_LENGTHS = (2, 3)


def resolve_players(
    history: DataFrame,
    listings: DataFrame,
    ledger: DataFrame,
    rule: FreeAgentRule = FreeAgentRule(),
) -> DataFrame:
    """Return one row per distinct (source, feed, mention, team), with the player it refers to.

    ``candidates`` is the number of matching players. ``player_id`` and ``player_name`` are set
    only if there is exactly one. ``status`` is "resolved", "ambiguous" or "unknown".
    """
    mentions = materialize(
        _with_name_keys(materialize(_extract_mentions(history, listings, rule)))
    )
    players = materialize(_build_player_dimension(history, mentions))

    def resolve_matches(matches: DataFrame) -> DataFrame:
        match_count = F.count_distinct("player_id")
        status = (
            F.when(match_count == 1, "resolved")
            .when(match_count > 1, "ambiguous")
            .otherwise("unknown")
        )
        return matches.groupBy("source", "feed", "mention", "team").agg(
            *(
                F.when(match_count == 1, F.min(column)).alias(column)
                for column in ("player_id", "player_name")
            ),
            match_count.alias("candidates"),
            status.alias("status"),
        )

    is_team_compatible = F.coalesce(F.col("team") == F.col("only_team"), F.lit(True))
    full_name_matches = mentions.join(players, "name_key").filter(is_team_compatible)

    # Ledgers contain only alert candidates, so players who never qualified are only a fallback.
    short_name_window = Window.partitionBy("feed", "mention")
    short_name_lookup = (
        full_name_matches.filter(F.col("source") == "listing")
        .withColumn("mention", abbreviate_name(F.col("mention")))
        .withColumn(
            "likeliest",
            F.col("was_candidate") == F.max("was_candidate").over(short_name_window),
        )
        .filter("likeliest")
        .select("feed", "mention", "player_id", "player_name")
    )
    ledger_mentions = ledger.dropna(subset="name").select(
        F.lit("ledger").alias("source"), "feed", F.col("name").alias("mention")
    )
    short_name_matches = ledger_mentions.join(
        short_name_lookup, ["feed", "mention"], "left"
    )
    return resolve_matches(
        full_name_matches.unionByName(short_name_matches, allowMissingColumns=True)
    )


def _extract_mentions(
    history: DataFrame, listings: DataFrame, rule: FreeAgentRule
) -> DataFrame:
    """Return the distinct full-name mentions, with their row count and normalized ``spelling``."""
    team = extract_team(F.col("team_position")).alias("team")
    board_mentions = history.groupBy(
        F.lit("board").alias("source"), "feed", "player", team
    ).agg(F.count("*").alias("rows"))
    listing_mentions = listings.groupBy(
        F.lit("listing").alias("source"), "feed", "player"
    ).agg(
        F.count("*").alias("rows"),
        (F.count_if(meets_share_threshold(rule)) > 0).alias("was_candidate"),
    )
    return (
        board_mentions.unionByName(listing_mentions, allowMissingColumns=True)
        .dropna(subset="player")
        .withColumnRenamed("player", "mention")
        .withColumn("spelling", fold_spelling(_normalize_whitespace(F.col("mention"))))
    )


def _normalize_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def _with_name_keys(mentions: DataFrame) -> DataFrame:
    """Add ``name_key``: the longest known spelling that remains after stripping appended text.

    A trailing note is stripped only if every mention of the spelling ends in prose, and only if
    the remaining full name also occurs on its own. Otherwise the spelling is kept intact,
    regardless of length.
    """
    spelling = F.col("spelling")
    word_count = F.regexp_count("spelling", F.lit(" ")) + 1
    has_trailing_note = _normalize_whitespace(F.col("mention")).rlike(
        _TRAILING_NOTE_PATTERN
    )
    spellings = mentions.groupBy("spelling").agg(
        F.bool_and(has_trailing_note).alias("has_note")
    )
    max_name_words = (
        mentions.filter(~has_trailing_note).agg(F.max(word_count)).first()[0] or 0
    )
    prefix_lengths = F.sequence(
        F.lit(2), F.least(word_count - 2, F.lit(max(max_name_words, 2)))
    )
    tokens = F.split(spelling, " ", max(max_name_words, 2) + 1)
    prefixes = F.transform(
        prefix_lengths,
        lambda num_words: F.array_join(F.slice(tokens, 1, num_words), " "),
    )
    prefixes_before_note = F.when(F.col("has_note"), prefixes).otherwise(F.array())
    suffix_start = F.regexp_instr(spelling, F.lit(f"(?i){POSITION_SUFFIX_PATTERN}"))
    prefixes_before_team = [
        F.when(
            suffix_start > length + 1,
            F.rtrim(F.left(spelling, suffix_start - 1 - length)),
        )
        for length in TEAM_CODE_LENGTHS
    ]
    candidate_names = F.concat(
        prefixes_before_note, F.array_compact(F.array(*prefixes_before_team))
    )
    name_key_lookup = (
        spellings.withColumn("name_key", F.explode(candidate_names))
        .join(spellings.select(spelling.alias("name_key")), "name_key", "left_semi")
        .groupBy("spelling")
        .agg(F.max("name_key").alias("name_key"))
    )
    keyed_mentions = lookup(mentions, name_key_lookup, ["spelling"], "left")
    return keyed_mentions.withColumn("name_key", F.coalesce("name_key", spelling))


def _build_player_dimension(history: DataFrame, mentions: DataFrame) -> DataFrame:
    """Build one row per name (per name and ``only_team`` for namesakes), with its ``player_id``."""
    words = F.split(_normalize_whitespace(F.col("mention")), " ")
    display_name = F.concat_ws(" ", F.slice(words, 1, F.size(F.split("name_key", " "))))
    canonical_names = (
        mentions.groupBy("name_key", display_name.alias("written"))
        .agg(
            F.sum("rows").alias("rows"),
            F.bool_or(F.col("spelling") == F.col("name_key")).alias("bare"),
        )
        .groupBy("name_key")
        .agg(F.max(F.struct("bare", "rows", "written"))["written"].alias("player_name"))
    )
    stints = materialize(_get_namesake_stints(history, mentions))
    stint_components = connected_components(
        _build_trade_edges(stints)
    ).withColumnRenamed("node", "stint")
    teams = stints.join(stint_components, "stint", "left").select(
        "stint.name_key",
        F.col("stint.team").alias("only_team"),
        F.coalesce("component", "stint")["team"].alias("first_team"),
    )
    player_id = F.sha2(F.to_json(F.struct("name_key", "first_team")), 256).substr(1, 24)
    return canonical_names.join(teams, "name_key", "left").withColumn(
        "player_id", player_id
    )


def _get_namesake_stints(history: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return first and last seen times per team for names on multiple teams in one snapshot."""
    name_keys = mentions.select(F.col("mention").alias("player"), "name_key").distinct()
    multi_team_flags = mentions.groupBy("name_key").agg(
        (F.min("team") < F.max("team")).alias("several_teams")
    )
    multi_team_names = name_keys.join(
        multi_team_flags.filter("several_teams"), "name_key", "left_semi"
    )
    observations = (
        lookup(history, multi_team_names, ["player"])
        .select(
            "name_key",
            "feed",
            "time_fetched",
            extract_team(F.col("team_position")).alias("team"),
        )
        .dropna(subset="team")
        .distinct()
    )
    teams_per_snapshot = observations.groupBy(
        "name_key", "feed", "time_fetched"
    ).count()
    namesakes = teams_per_snapshot.filter(F.col("count") > 1)
    return (
        observations.groupBy("name_key", "team")
        .agg(
            F.min("time_fetched").alias("first_seen"),
            F.max("time_fetched").alias("last_seen"),
        )
        .join(namesakes.select("name_key").distinct(), "name_key", "left_semi")
        .select(F.struct("name_key", "first_seen", "team").alias("stint"), "last_seen")
    )


def _build_trade_edges(stints: DataFrame) -> DataFrame:
    """Build edges (a, b) where a name's next event after stint a ends is the start of stint b."""
    boundary_times = F.array("stint.first_seen", "last_seen")
    events = stints.select("stint", F.posexplode(boundary_times).alias("ends", "time"))
    event_window = Window.partitionBy("stint.name_key").orderBy("time", "ends", "stint")
    prev_ended_stint = F.lag(F.when(F.col("ends") == 1, F.col("stint"))).over(
        event_window
    )
    return (
        events.withColumn("a", prev_ended_stint)
        .filter((F.col("ends") == 0) & F.col("a").isNotNull())
        .select("a", F.col("stint").alias("b"))
    )
