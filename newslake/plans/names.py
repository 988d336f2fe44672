"""Names, places and slugs: namesakes, spelling variants, slug words and
reuse, likely double entries, follow-up chains and typo clusters.

Unicode normalisation runs in vectorised pandas UDFs (Spark SQL has no NFC or
NFD); everything else (grouping, joins, windows) stays in the JVM. Where the
same raw value repeats, the UDF sees each distinct value once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.text import accentless_key_udf, is_blank, name_key_udf, words_udf
from newslake.operators.dedupe import deduplicate
from newslake.operators.graph import connected_components
from newslake.operators.sessions import chained
from newslake.session import materialize
from newslake.sources.tables import read_table

FOLLOW_UP_GAP_SECONDS = 72 * 3600
MIN_CLUSTER_KEY_LENGTH = 5
MOST_PIECES = 16


def _stories_rows(spark, tables_dir):
    return deduplicate(read_table(spark, tables_dir, model.STORY_TABLE), ["CODMATERIA"])


def _keyed_distinct(df: DataFrame, column: str, key_udf, key: str) -> DataFrame:
    """Distinct non-null values of ``column`` with their key (null when blank)."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return values.withColumn(key, key_udf(F.col(column)))


def namesake_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff names shared by several ids once case, spacing and Unicode form are normalised."""
    staff = read_table(spark, tables_dir, model.STAFF_TABLE).select("CODUSUARIO", "US_NOME")
    keyed = staff.withColumn("NAME_KEY", name_key_udf(F.col("US_NOME"))).where(F.col("NAME_KEY").isNotNull())
    groups = keyed.groupBy("NAME_KEY").agg(
        F.array_sort(F.collect_set("CODUSUARIO")).alias("IDS"),
        F.countDistinct("US_NOME").alias("VARIANTS"))
    return groups.where(F.size("IDS") >= 2).select(
        "NAME_KEY", "IDS", F.size("IDS").cast("bigint").alias("N"), F.col("VARIANTS").cast("bigint"))


def location_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw locations with their row counts and accent-free key."""
    m = read_table(spark, tables_dir, model.STORY_TABLE)
    counts = m.where(F.col("MA_LOCAL").isNotNull()).groupBy("MA_LOCAL").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("LOCATION_KEY", accentless_key_udf(F.col("MA_LOCAL"))).where(
        F.col("LOCATION_KEY").isNotNull())


def location_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw locations that differ only by case, spacing, accents or Unicode form."""
    groups = location_keys(spark, tables_dir).groupBy("LOCATION_KEY").agg(
        F.array_sort(F.collect_list("MA_LOCAL")).alias("VARIANTS"),
        F.sum("n").cast("bigint").alias("ROWS"))
    return groups.where(F.size("VARIANTS") >= 2)


def slug_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories per year whose normalised slug holds each word."""
    s = _stories_rows(spark, tables_dir).where(F.col("MA_DATA").isNotNull() & F.col("MA_RETRANCA").isNotNull())
    words = _keyed_distinct(s, "MA_RETRANCA", words_udf, "__words")
    joined = s.select("CODMATERIA", F.year("MA_DATA").cast("int").alias("ANO"), "MA_RETRANCA").join(
        words, "MA_RETRANCA")
    exploded = joined.select("ANO", F.explode("__words").alias("WORD"))
    return exploded.groupBy("ANO", "WORD").agg(F.count(F.lit(1)).alias("STORIES"))


def slug_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised slugs held by several stories, with the dates they span."""
    s = _stories_rows(spark, tables_dir).where(~is_blank(F.col("MA_RETRANCA")))
    keys = _keyed_distinct(s, "MA_RETRANCA", name_key_udf, "SLUG_KEY").where(F.col("SLUG_KEY").isNotNull())
    joined = s.select("MA_RETRANCA", "MA_DATA").join(keys, "MA_RETRANCA")
    groups = joined.groupBy("SLUG_KEY").agg(
        F.count(F.lit(1)).alias("STORIES"), F.min("MA_DATA").alias("FIRST_DATE"),
        F.max("MA_DATA").alias("LAST_DATE"), F.countDistinct("MA_RETRANCA").alias("VARIANTS"))
    return groups.where(F.col("STORIES") >= 2).select(
        "SLUG_KEY", "STORIES", "FIRST_DATE", "LAST_DATE", F.col("VARIANTS").cast("bigint"))


def _group_members(df: DataFrame, keys, id_col: str, group_id: str, size: str, min_size: int = 2) -> DataFrame:
    """The members of each group with its smallest id and their number.

    Both are found where the shuffle brings a group together, so ``df`` is computed and
    moved once. Rows with a null key count for no group.
    """
    group = Window.partitionBy(*keys)
    without_null = F.expr(f"count({', '.join(keys)})")
    return df.select(id_col, F.min(id_col).over(group).alias(group_id), without_null.over(group).alias(size)).where(F.col(size) >= min_size)


def likely_duplicate_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories with the same reporter, day and normalised slug under different ids."""
    s = _stories_rows(spark, tables_dir).where(
        F.col("CODREPORTER").isNotNull() & F.col("MA_DATA").isNotNull() & ~is_blank(F.col("MA_RETRANCA")))
    keys = _keyed_distinct(s, "MA_RETRANCA", name_key_udf, "__slug")
    keyed = s.select("CODMATERIA", "CODREPORTER", F.to_date("MA_DATA").alias("__day"), "MA_RETRANCA").join(
        keys, "MA_RETRANCA")
    return _group_members(keyed, ["CODREPORTER", "__day", "__slug"], "CODMATERIA", "GROUP_ID", "GROUP_SIZE")


def story_follow_up_chains(spark: SparkSession, tables_dir: str,
                           gap_seconds: int = FOLLOW_UP_GAP_SECONDS) -> DataFrame:
    """Stories linked by same normalised slug and city within the gap, transitively."""
    s = _stories_rows(spark, tables_dir).where(
        F.col("MA_DATA").isNotNull() & F.col("CODMUNICIPIO").isNotNull() & ~is_blank(F.col("MA_RETRANCA")))
    slugs = _keyed_distinct(s, "MA_RETRANCA", name_key_udf, "__slug")
    keyed = s.select("CODMATERIA", "CODMUNICIPIO", "MA_DATA", "MA_RETRANCA").join(slugs, "MA_RETRANCA")
    return chained(keyed, ["__slug", "CODMUNICIPIO"], "MA_DATA", "CODMATERIA", gap_seconds,
                   "CHAIN_ID", "CHAIN_SIZE").where(F.col("CHAIN_SIZE") >= 2)


def _shared_pieces(keys: DataFrame) -> DataFrame:
    """(id, begin, end, longer): the pieces of keys that alone can hold the edit to another key.

    A key is cut into at most ``MOST_PIECES`` pieces, of two or more characters. An
    edit lies in one of them, and all around that piece is the same in both keys.
    ``longer`` tells that the key has the one character more.
    """
    sides = keys.select("id", "k", F.explode(F.array(F.lit(0), F.lit(1))).alias("more")).withColumn("n", F.length("k") - F.col("more"))
    parts = F.least(F.lit(MOST_PIECES), F.greatest(F.lit(1), F.expr("int(n div 2)")))
    pieces = (sides.withColumn("parts", parts).select("*", F.explode(F.expr("sequence(0, parts - 1)")).alias("i"))
              .selectExpr("id", "k", "more", "n", "int(n * i div parts) AS begin", "int(n * (i + 1) div parts) AS end"))
    around = F.expr("xxhash64(n, begin, substring(k, 1, begin), substring(k, end + more + 1))")
    pieces, _folder = materialize(pieces.select("id", "begin", "end", (F.col("more") == 1).alias("longer"), around.alias("around")), "key-pieces")
    met = pieces.groupBy("around").agg(F.count_if(~F.col("longer")).alias("same"), F.count(F.lit(1)).alias("all"))
    return pieces.join(met.where("same > 0 and all > 1"), "around").select("id", "begin", "end", "longer")


def edit_distance_one_edges(keys: DataFrame) -> DataFrame:
    """Edges between keys at edit distance exactly one, without comparing all pairs.

    ``keys`` has column k and its MD5 as id, which stands for it in the edges.
    Only in pieces that another key can differ in does a key emit its one-deletion
    variants (position, MD5), so a long key without a neighbour emits none. Keys sharing a
    variant at the same position differ by one substitution: each is linked
    to the group's smallest key, which gives the same components as linking
    all of them. A variant equal to another key is an insertion/deletion.
    """
    variants = _shared_pieces(keys).join(keys, "id").select(
        "id", "k", "longer", F.explode(F.expr("sequence(begin, end - if(longer, 0, 1))")).alias("pos")).select(
        "id", "longer", "pos", F.md5(F.expr("concat(substring(k, 1, pos), substring(k, pos + 2))")).alias("variant"))
    variants, _folder = materialize(variants, "key-variants")
    same = variants.where("not longer")
    firsts = same.groupBy("pos", "variant").agg(F.min("id").alias("root"))
    subst = same.join(firsts, ["pos", "variant"]).where(F.col("id") != F.col("root")).select(
        F.col("id").alias("src"), F.col("root").alias("dst"))
    indel = variants.where("longer").join(keys.select(F.col("id").alias("variant")), "variant").select(
        F.col("id").alias("src"), F.col("variant").alias("dst"))
    return subst.unionByName(indel).distinct()


def location_variant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of location keys linked by one-character typos, followed transitively."""
    keys, _folder = materialize(
        location_keys(spark, tables_dir).select(F.col("LOCATION_KEY").alias("k")).distinct()
        .where(F.length("k") >= MIN_CLUSTER_KEY_LENGTH).withColumn("id", F.md5("k")), "location-keys")
    edges, _folder = materialize(edit_distance_one_edges(keys), "key-edges")
    linked = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    named = connected_components(linked, edges).join(keys, "id")
    clusters = named.groupBy("component").agg(F.min("k").alias("CLUSTER"), F.count(F.lit(1)).alias("CLUSTER_SIZE"))
    return named.join(clusters.where(F.col("CLUSTER_SIZE") >= 2), "component").select(
        F.col("k").alias("LOCATION_KEY"), "CLUSTER", "CLUSTER_SIZE")


def crew_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pairs of staff ids named together by a story, in any two roles."""
    s = read_table(spark, tables_dir, model.STORY_TABLE)
    roles = ["CODREPORTER", "CODPRODUTOR", "CODCINEGRAFISTA"]
    pairs = None
    for i in range(3):
        for j in range(i + 1, 3):
            p = s.select(F.col(roles[i]).alias("src"), F.col(roles[j]).alias("dst"))
            pairs = p if pairs is None else pairs.unionByName(p)
    pairs = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    pairs = pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    staff = (read_table(spark, tables_dir, model.STAFF_TABLE)
                            .select(F.col("CODUSUARIO").alias("__id")).distinct())
    pairs = pairs.join(staff, pairs["src"] == staff["__id"], "left_semi")
    return pairs.join(staff, pairs["dst"] == staff["__id"], "left_semi")


def crew_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected teams of staff linked through stories they worked on together."""
    staff = read_table(spark, tables_dir, model.STAFF_TABLE).select(F.col("CODUSUARIO").alias("id"))
    comps = connected_components(staff, crew_edges(spark, tables_dir))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("COMPONENT_SIZE"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("CODUSUARIO"), F.col("component").alias("COMPONENT"),
        F.col("COMPONENT_SIZE").cast("bigint"))


def staff_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of staff in the reporter / camera-operator collaboration graph."""
    from newslake.operators.graph import pagerank
    s = _stories_rows(spark, tables_dir).select(
        F.col("CODREPORTER").alias("a"), F.col("CODCINEGRAFISTA").alias("b"))
    staff = (read_table(spark, tables_dir, model.STAFF_TABLE)
                            .select(F.col("CODUSUARIO").alias("__id")).distinct())
    s = s.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    s = s.join(staff, s["a"] == staff["__id"], "left_semi").join(staff, s["b"] == staff["__id"], "left_semi")
    und = s.select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"))
    w = und.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    edges = w.select(F.col("x").alias("src"), F.col("y").alias("dst"), "weight").unionByName(
        w.select(F.col("y").alias("src"), F.col("x").alias("dst"), "weight"))
    return pagerank(edges, damping).select(F.col("v").alias("CODUSUARIO"), F.col("score").alias("SCORE"))
