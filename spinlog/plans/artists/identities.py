"""Entity resolution for artists across the feed, the stored tables and the catalog.

1. Split credits into members. ``A & B`` stays a single act unless either half is also credited on its own.
2. Romanize names and normalize them to ignore case, accents, punctuation, word order and "the".
3. Treat a name as a variant of one with more songs or mentions if the spellings are similar and their songs support the
   match. Link a non-Latin name to the Latin name with the most similar songs. Each name links only to its best match,
   so neither a misspelling close to two artists nor a cover band can merge them.
4. Split a name with a significant number of songs in each of several genres into separate artists, one per genre.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    mode,
    posexplode,
    replace,
    sort_array,
    struct,
    when,
)

from spinlog.functions.scripts import is_latin, romanize
from spinlog.functions.text import (
    lower_trim,
    name_key,
    null_if_empty,
    normalized,
    words,
)
from spinlog.model import ARTISTS, ITEM_METADATA
from spinlog.operators.bags import union_all
from spinlog.operators.components import with_component
from spinlog.operators.costly import (
    ensure_parallelism,
    repartition_by_keys,
    with_costly_columns,
)
from spinlog.operators.edit_distance import edit_distance_join
from spinlog.operators.joins import lookup
from spinlog.operators.ranking import with_row_number
from spinlog.operators.sets import find_half_contained_sets, with_intersection_size
from spinlog.plans.artists.credits import DUO_SEPARATOR, GUEST_SEPARATOR, split_credit
from spinlog.plans.artists.names import MIN_MISSPELLED_LENGTH
from spinlog.session import materialize, materialize_all
from spinlog.sources.dataset import (
    REGIONAL_CATALOG,
    read_catalog,
    read_feed,
    read_table,
)

MAX_EDIT_DISTANCE = 2
MAX_MISSPELLING_SONGS = 2
MIN_ALIAS_SHARED_SONGS = 3
MIN_NAMESAKE_SONGS = 4
MIN_NAMESAKE_SHARE = 0.2


def resolve_identities(
    feed: DataFrame,
    artists: DataFrame,
    item_metadata: DataFrame,
    catalogs: Mapping[str, DataFrame],
) -> DataFrame:
    """Resolve each member of each credit to an artist identity.

    Returns one row per ``source`` (feed, stored or a catalog name), ``credit``, ``member_no`` and ``identity_id``, with
    the raw ``member``, the identity's most frequent name, its genre, and the credit's number of ``songs`` for that
    identity. A credit shared by different artists with the same name has one row for each of them.
    """
    mentions = materialize(_collect_mentions(feed, artists, item_metadata, catalogs))
    credit_members = materialize(_members(mentions.select("credit").distinct()))
    member_mentions = materialize(lookup(mentions, credit_members, ["credit"]))
    clustered = materialize(
        with_component(
            member_mentions,
            "name",
            _build_variant_edges(member_mentions, credit_members),
        )
    )
    resolved = materialize(_with_disambiguation_genre(clustered))

    identity_keys = ["component", "career"]
    member_keys = ["source", "credit", "member_no", "member"]
    most_frequent_name = min_by("member", struct(-col("count"), "member")).alias(
        "artist_name"
    )
    identity_names = (
        resolved.groupBy(*identity_keys, "member")
        .count()
        .groupBy(*identity_keys)
        .agg(most_frequent_name)
    )
    identities = with_row_number(
        identity_names.withColumn("person", struct(*identity_keys)),
        "identity_id",
        identity="person",
    )
    song_counts = resolved.groupBy(*member_keys, *identity_keys).agg(
        count_distinct("song").alias("songs")
    )
    genre = null_if_empty("career").alias("genre")
    return lookup(song_counts, identities, identity_keys).select(
        *member_keys, "identity_id", "artist_name", genre, "songs"
    )


def _collect_mentions(
    feed: DataFrame,
    artists: DataFrame,
    item_metadata: DataFrame,
    catalogs: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the distinct combinations of source, credit, normalized song and genre."""
    titles = item_metadata.select(
        col("artist_id").alias("id"), "secondary_title"
    ).distinct()
    stored_credits = union_all(
        [
            artists.select("name"),
            lookup(titles, artists, ["id"]).select("name", "secondary_title"),
        ]
    )
    sources = {
        "feed": feed.select("artist_name", "track_title")
        .distinct()
        .toDF("credit", "title"),
        "stored": stored_credits.toDF("credit", "title"),
    }
    for source, catalog in catalogs.items():
        sources[source] = ensure_parallelism(
            catalog.select("artist", "track", "genre")
        ).toDF("credit", "title", "genre")
    raw_mentions = union_all(
        df.withColumn("source", lit(source)) for source, df in sources.items()
    )
    song = normalized("title").alias("song")
    genre = null_if_empty(lower_trim("genre")).alias("genre")
    return (
        raw_mentions.filter(isnotnull("credit"))
        .select("source", "credit", song, genre)
        .distinct()
    )


def _members(credits: DataFrame) -> DataFrame:
    """Split each credit into its members and add a normalized ``name`` key for each."""

    def explode_parts(
        df: DataFrame, text_col: str, separator: str, index_col: str, part_col: str
    ) -> DataFrame:
        return df.select(
            "*",
            posexplode(split_credit(text_col, separator)).alias(index_col, part_col),
        )

    def with_name_key(df: DataFrame, text_col: str) -> DataFrame:
        return with_costly_columns(
            df, {"name": coalesce(name_key(romanize(text_col)), lower(text_col))}
        )

    acts = explode_parts(
        repartition_by_keys(credits, "credit"),
        "credit",
        GUEST_SEPARATOR,
        "act_no",
        "act",
    )
    act_parts = materialize(
        with_name_key(
            explode_parts(acts, "act", DUO_SEPARATOR, "half_no", "half"), "half"
        )
    )
    solo_names = (
        act_parts.filter(col("half") == col("act"))
        .select("name", lit(True).alias("is_solo"))
        .distinct()
    )

    # Rebuild the credit with a comma at each member boundary, then split on those commas.
    leading_comma = when(col("is_solo") | (col("half_no") == 0), ",")
    trailing_comma = when(col("is_solo"), ",")
    delimited_part = struct(
        "act_no",
        "half_no",
        concat_ws("", leading_comma, "half", trailing_comma).alias("text"),
    )
    by_credit = repartition_by_keys(
        lookup(act_parts, solo_names, ["name"], "left"), "credit"
    ).groupBy("credit")
    delimited_credits = by_credit.agg(
        array_join(
            sort_array(collect_list(delimited_part))["text"], DUO_SEPARATOR
        ).alias("marked")
    )
    members = with_name_key(
        explode_parts(
            delimited_credits,
            "marked",
            f"({DUO_SEPARATOR})?,({DUO_SEPARATOR})?",
            "index",
            "member",
        ),
        "member",
    )
    return members.select(
        "credit", (col("index") + 1).alias("member_no"), "member", "name"
    )


def _build_variant_edges(
    member_mentions: DataFrame, credit_members: DataFrame
) -> DataFrame:
    """Return an edge from each variant name to its best match, ranked by similarity, then song and mention counts."""
    profile = struct(
        struct(
            count_distinct("song").alias("songs"), count("*").alias("mentions"), "name"
        ).alias("standing"),
        mode("genre", deterministic=True).alias("genre"),
        F.max(is_latin("member")).alias("is_latin"),
    )
    profiles, name_songs, spellings = materialize_all(
        member_mentions.groupBy("name").agg(profile.alias("profile")),
        member_mentions.select("name", "song").dropna().distinct(),
        _build_spelling_keys(credit_members),
    )
    misspellings = _find_misspellings(spellings, profiles, name_songs)
    # Infinite similarity gives spelling matches priority over matches based only on shared songs.
    spelling_matches = misspellings.select(
        "variant.standing.name", lit(math.inf), "main.standing"
    )
    candidates = (
        _find_cross_script_aliases(profiles, name_songs)
        .select("name", "similarity", "standing")
        .union(spelling_matches)
    )
    return (
        candidates.groupBy("name")
        .agg(F.max(struct("similarity", "standing"))["standing"]["name"])
        .toDF("a", "b")
    )


def _build_spelling_keys(credit_members: DataFrame) -> DataFrame:
    """Concatenate each name's words in original and sorted order, keeping keys long enough for fuzzy matching."""
    original_order_key = array_join(array_remove(words(romanize("member")), "the"), "")
    spelling_keys = explode(array(original_order_key, replace("name", lit(" ")))).alias(
        "form"
    )
    return (
        credit_members.select("name", spelling_keys)
        .filter(length("form") >= MIN_MISSPELLED_LENGTH)
        .distinct()
    )


def _find_misspellings(
    spellings: DataFrame, profiles: DataFrame, name_songs: DataFrame
) -> DataFrame:
    """Return ``variant`` and ``main`` profiles of similarly spelled names whose songs are consistent with one artist."""
    join_sides = spellings.toDF("small", "form"), spellings.toDF("large", "other_form")
    fuzzy_matches = edit_distance_join(
        join_sides[0], "form", join_sides[1], "other_form", [], MAX_EDIT_DISTANCE
    ).filter("small != large")
    pairs = fuzzy_matches.groupBy("small", "large").agg(
        F.min("distance").alias("distance")
    )
    for name_col, profile_col in (("small", "variant"), ("large", "main")):
        pairs = lookup(pairs, profiles.toDF(name_col, profile_col), [name_col])
    pairs = materialize(pairs.filter(col("variant.standing") < col("main.standing")))

    overlaps = with_intersection_size(
        pairs.select("small", "large"), name_songs.toDF("set_id", "member")
    )
    is_likely_typo = (col("distance") == 1) & (
        col("variant.standing.songs") <= MAX_MISSPELLING_SONGS
    )
    genres_compatible = coalesce(col("variant.genre") == col("main.genre"), lit(True))
    pairs_with_overlap = pairs.join(overlaps, ["small", "large"], "left")
    shares_most_songs = 2 * col("shared") >= col("variant.standing.songs")
    return pairs_with_overlap.filter(
        (col("distance") == 0)
        | shares_most_songs
        | (is_likely_typo & genres_compatible)
    )


def _find_cross_script_aliases(profiles: DataFrame, name_songs: DataFrame) -> DataFrame:
    """Return each non-Latin ``name`` with the ``standing`` of every Latin name that it shares enough songs with.

    A match must share at least ``MIN_ALIAS_SHARED_SONGS`` songs and half of the smaller song set, regardless of the
    larger set's size. The Jaccard ``similarity`` is used only to rank matches, so a cover band's other songs lower its rank.
    """
    eligible_profiles = profiles.filter(
        col("profile.standing.songs") >= MIN_ALIAS_SHARED_SONGS
    )
    songs_with_script = lookup(
        name_songs, eligible_profiles.select("name", "profile.is_latin"), ["name"]
    )
    song_sets = materialize(
        songs_with_script.select("name", "song", "is_latin").toDF(
            "set_id", "member", "side"
        )
    )
    pairs = find_half_contained_sets(song_sets, MIN_ALIAS_SHARED_SONGS)
    shared = col("shared")
    similarity = (shared / (col("small_size") + col("large_size") - shared)).alias(
        "similarity"
    )
    symmetric_pairs = pairs.select(
        expr("stack(2, small, large, large, small) as (name, partner)"), similarity
    )
    non_latin_pairs = lookup(
        symmetric_pairs,
        eligible_profiles.filter(~col("profile.is_latin")),
        ["name"],
        "left_semi",
    )
    latin_profiles = eligible_profiles.filter("profile.is_latin").select(
        col("name").alias("partner"), "profile.standing"
    )
    return lookup(non_latin_pairs, latin_profiles, ["partner"])


def _with_disambiguation_genre(member_mentions: DataFrame) -> DataFrame:
    """Add ``career`` to separate same-name artists: the song's genre if significant for the name, else its top genre."""
    by_song = member_mentions.dropna(subset=["song", "genre"]).groupBy(
        "component", "song"
    )
    song_genres = materialize(by_song.agg(F.min("genre").alias("song_genre")))
    genre_counts = song_genres.groupBy("component", "song_genre").count()
    genre_share = col("count") / F.sum("count").over(Window.partitionBy("component"))
    flagged_genres = genre_counts.withColumn(
        "is_solid",
        (col("count") >= MIN_NAMESAKE_SONGS) & (genre_share >= MIN_NAMESAKE_SHARE),
    )
    component_genres = flagged_genres.groupBy("component").agg(
        collect_list(when(col("is_solid"), col("song_genre"))).alias("solid_genres"),
        F.max(struct("count", "song_genre"))["song_genre"].alias("main_genre"),
    )
    with_genres = lookup(
        lookup(member_mentions, song_genres, ["component", "song"], "left"),
        component_genres,
        ["component"],
        "left",
    )
    significant_genre = when(
        array_contains("solid_genres", col("song_genre")), col("song_genre")
    )
    return with_genres.select(
        *member_mentions.columns,
        coalesce(significant_genre, "main_genre", lit("")).alias("career"),
    )


def _resolve_dataset_identities(
    spark: SparkSession, data_dir: str, **extra_catalogs: DataFrame
) -> DataFrame:
    artists = read_table(spark, data_dir, ARTISTS)
    item_metadata = read_table(spark, data_dir, ITEM_METADATA)
    catalogs = {"catalog": read_catalog(spark, data_dir), **extra_catalogs}
    return resolve_identities(
        read_feed(spark, data_dir), artists, item_metadata, catalogs
    )


def resolve_artist_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every credit in the feed, the stored tables and the catalog to one identity per artist."""
    return _resolve_dataset_identities(spark, data_dir)


def resolve_regional_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve artist identities including the regional catalog, which lists many artists in non-Latin scripts."""
    return _resolve_dataset_identities(
        spark, data_dir, regional=read_table(spark, data_dir, REGIONAL_CATALOG)
    )
