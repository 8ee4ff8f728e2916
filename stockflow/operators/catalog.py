"""Category hierarchy, keyword categorisation and guarded catalog changes.

The hierarchy is an adjacency list that may hold cycles, self-parents and
dangling parents. Paths to the root double in length with each step, so even a
very deep hierarchy takes few steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import ci_ai
from stockflow.sources.tables import dealt, landed

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def category_tree(categories: DataFrame) -> DataFrame:
    """Root, depth and path from the root of every category; unreached ones get NULLs.

    Every category knows the end of its path and the parent ``above`` it; each step puts the path
    of that parent in front. Cycles, self-parents, missing parents and everything below them never
    get to a root. There is no depth limit: once a step takes no further category to its root,
    none is left that has one.
    """
    state = categories.filter("category_id IS NOT NULL AND NOT category_id <=> parent_id").select(
        "category_id", F.array("category_id").alias("path"), F.col("parent_id").alias("above"))
    state, reached = landed(state, "tree"), -1
    while (now := state.filter("above IS NULL").count()) > reached:
        reached = now
        upper = state.select(F.col("category_id").alias("_id"), F.col("path").alias("_path"), F.col("above").alias("_above"))
        longer = state.filter("above IS NOT NULL").join(upper, F.col("above") == F.col("_id")).select(
            "category_id", F.concat("_path", "path").alias("path"), F.col("_above").alias("above"))
        state = landed(state.filter("above IS NULL").unionByName(longer), "tree")
    found = state.filter("above IS NULL").select(
        "category_id", F.col("path")[0].alias("root_id"), (F.size("path") - 1).alias("depth"), "path")
    return categories.select("category_id").join(found, "category_id", "left")


def category_rollup(tree: DataFrame, products: DataFrame, levels: DataFrame) -> DataFrame:
    """Products and stored units per reached category, descendants included.

    Both are summed per category first; only those sums are passed up the paths.
    """
    units = levels.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    own = (products.select("product_id", "category_id").distinct().join(units, "product_id", "left")
           .groupBy("category_id").agg(F.count("*").alias("products"), F.sum("units").alias("units")))
    reached = tree.filter(F.col("root_id").isNotNull())
    passed = reached.join(own, "category_id").select(F.explode("path").alias("category_id"), "products", "units")
    sums = passed.groupBy("category_id").agg(F.sum("products").alias("products"), F.sum("units").alias("units"))
    zero = F.lit(0).cast("bigint")
    return reached.select("category_id").join(sums, "category_id", "left").select(
        "category_id", F.coalesce("products", zero).alias("products"), F.coalesce("units", zero).alias("units"))


def normalized_words(text: Column) -> Column:
    """Words of a text: map İ to i, lower-case, keep maximal runs of letters and digits."""
    lowered = F.lower(F.regexp_replace(text, "İ", "i"))
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def keyword_phrases(keywords: DataFrame, categories: DataFrame) -> DataFrame:
    """(category_id, phrase, words) of usable keywords of live categories."""
    live = categories.filter(~F.coalesce(F.col("is_delete"), F.lit(False))).select("category_id")
    return (keywords.filter(F.col("keyword").isNotNull())
            .join(live, "category_id", "left_semi")
            .select("category_id", normalized_words(F.trim("keyword")).alias("_w"))
            .filter(F.size("_w") >= 1)
            .select("category_id", F.array_join("_w", " ").alias("phrase"),
                    F.size("_w").alias("words"))
            .distinct())


def match_categories(products: DataFrame, keywords: DataFrame, categories: DataFrame
                     ) -> DataFrame:
    """The category whose keywords a product mentions most, with the keyword count.

    Product text (name, a space, description) is split into words and exploded
    into the word n-grams of every keyword length in use; an equi-join with the
    keyword phrases finds matches. Score = distinct matching phrases per
    category; the highest wins, ties to the lower category id.

    Products are dealt out by id before their texts are taken apart, so matches are counted
    where they are found. Rows that share an id are put behind each other first: each phrase
    is then met once for a product, and no task has to keep phrases to tell them apart.
    """
    phrases = keyword_phrases(keywords, categories)
    lengths = sorted(r[0] for r in phrases.select("words").distinct().collect())
    text = F.concat_ws(" ", F.col("name"), F.coalesce(F.col("description"), F.lit("")))
    texts = dealt(products.select("product_id", text.alias("_text")), "product_id").groupBy("product_id").agg(
        F.collect_set("_text").alias("_texts"))
    # The empty word after each text is in no phrase, so none reaches from one text into the next.
    words = F.transform("_texts", lambda one: F.concat(normalized_words(one), F.array(F.lit(""))))
    prod = texts.select("product_id", F.flatten(words).alias("_w"))

    def gram_of_length(n: int):
        return lambda i: F.array_join(F.slice(F.col("_w"), i, n), " ")

    grams = []
    for n in lengths:
        starts = F.sequence(F.lit(1), F.size("_w") - n + 1)
        grams.append(F.when(F.size("_w") >= n, F.transform(starts, gram_of_length(n)))
                     .otherwise(F.array().cast("array<string>")))
    if grams:
        exploded = prod.select("product_id", F.explode(F.array_distinct(F.flatten(F.array(*grams))))
                               .alias("phrase"))
    else:
        exploded = prod.select("product_id", F.lit(None).cast("string").alias("phrase")).limit(0)
    scores = (exploded.join(phrases.select("phrase", "category_id"), "phrase")
              .groupBy("product_id", "category_id")
              .agg(F.count("*").alias("score")))
    best = (scores.groupBy("product_id")
            .agg(F.max(F.struct(F.col("score"), (-F.col("category_id")).alias("neg")))
                 .alias("b"))
            .select("product_id", (-F.col("b.neg")).alias("matched_category_id"),
                    F.col("b.score").cast("int").alias("matched_keywords")))
    return products.select("product_id").join(best, "product_id", "left")


def purge_deleted_categories(categories: DataFrame, products: DataFrame, keywords: DataFrame
                             ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete categories flagged deleted unless a keyword still names them.

    A deleted category clears ``products.category_id`` and ``categories.parent_id``
    that point to it. All deletions are judged against the input at once.
    Returns (outcomes, remaining categories, products).
    """
    doomed = categories.filter(F.coalesce(F.col("is_delete"), F.lit(False))).select(
        "category_id").distinct()
    used = keywords.select("category_id").filter(F.col("category_id").isNotNull()).distinct()
    judged = doomed.join(used.withColumn("_used", F.lit(True)), "category_id", "left")
    deleted = judged.filter(F.col("_used").isNull()).select("category_id")
    prod_hits = (products.join(deleted, "category_id", "left_semi").groupBy("category_id")
                 .agg(F.count("*").alias("_p")))
    child_hits = (categories.select(F.col("parent_id").alias("category_id"))
                  .join(deleted, "category_id", "left_semi").groupBy("category_id")
                  .agg(F.count("*").alias("_c")))
    zero = F.lit(0).cast("bigint")
    outcomes = (judged.join(prod_hits, "category_id", "left").join(child_hits, "category_id", "left")
                .select("category_id",
                        F.when(F.col("_used"), "blocked").otherwise("deleted").alias("outcome"),
                        F.coalesce("_p", zero).alias("products_cleared"),
                        F.coalesce("_c", zero).alias("children_cleared")))
    gone = deleted.withColumn("_gone", F.lit(True))
    kept = (categories.join(deleted, "category_id", "left_anti")
            .join(gone.withColumnRenamed("category_id", "parent_id"), "parent_id", "left")
            .withColumn("parent_id", F.when(F.col("_gone"), F.lit(None).cast("bigint"))
                        .otherwise(F.col("parent_id")))
            .select(*categories.columns))
    cleared = (products.join(gone, "category_id", "left")
               .withColumn("category_id", F.when(F.col("_gone"), F.lit(None).cast("bigint"))
                           .otherwise(F.col("category_id")))
               .select(*products.columns))
    return outcomes, kept, cleared


def insert_categories(batch: DataFrame, max_chars: int = 100) -> DataFrame:
    """Verdict per category of a batch inserted in id order into an empty table.

    A row is accepted when its name is present and fits, no accepted lower-id row
    has the same name (ignoring case and accents), and its parent is NULL, itself,
    or an accepted lower-id row. Reasons, first failing: not_null, too_long,
    unique, foreign_key. A row's verdict depends only on lower-id rows, so rows
    are decided in rounds: each round decides every row whose name rivals and
    parent are already decided (the lowest undecided row always is). Each round
    is checkpointed.
    """
    local = (F.when(F.col("name").isNull(), "not_null")
             .when(F.char_length("name") > max_chars, "too_long"))
    rows = batch.select("category_id", "parent_id", ci_ai("name").alias("_v"),
                        local.alias("reason"))
    # Resolve each name to an integer group once, so the rounds join on longs only.
    groups = (rows.filter(F.col("_v").isNotNull()).groupBy("_v")
              .agg(F.min("category_id").alias("_grp")))
    state = (rows.join(groups, "_v", "left")
             .select("category_id", "parent_id", "_grp", "reason",
                     F.when(F.col("reason").isNotNull(), F.lit("R")).alias("status"))
             .checkpoint())
    while not state.filter(F.col("status").isNull()).isEmpty():
        open_rows = state.filter(F.col("status").isNull())
        first_open = open_rows.groupBy("_grp").agg(F.min("category_id").alias("_open_min"))
        first_taken = (state.filter(F.col("status") == "A").groupBy("_grp")
                       .agg(F.min("category_id").alias("_taken_min")))
        parent = state.select(F.col("category_id").alias("parent_id"),
                              F.col("status").alias("_pstatus"),
                              F.lit(True).alias("_pexists"))
        df = (state.join(first_open, "_grp", "left").join(first_taken, "_grp", "left")
              .join(parent, "parent_id", "left"))
        me = F.col("category_id")
        undecided = F.col("status").isNull()
        name_wait = F.col("_open_min").isNotNull() & (F.col("_open_min") < me)
        name_taken = F.col("_taken_min").isNotNull() & (F.col("_taken_min") < me)
        parent_free = F.col("parent_id").isNull() | (F.col("parent_id") == me)
        parent_lower = F.col("_pexists").isNotNull() & (F.col("parent_id") < me)
        parent_ok = parent_free | (parent_lower & (F.col("_pstatus") == "A"))
        parent_bad = ~parent_free & (~parent_lower | (F.col("_pstatus") == "R"))
        decide = undecided & ~name_wait
        new_status = (F.when(~decide, F.col("status"))
                      .when(name_taken, F.lit("R"))
                      .when(parent_ok, F.lit("A"))
                      .when(parent_bad, F.lit("R")))
        new_reason = (F.when(~decide, F.col("reason"))
                      .when(name_taken, F.lit("unique"))
                      .when(parent_ok, F.lit(None).cast("string"))
                      .when(parent_bad, F.lit("foreign_key")))
        state = df.select("category_id", "parent_id", "_grp", new_reason.alias("reason"),
                          new_status.alias("status")).checkpoint()
    return state.select("category_id", (F.col("status") == "A").alias("accepted"), "reason")


def _without_one_letter(word: str) -> Column:
    """(place, rest) for each letter that can be left out of a word."""
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.struct(
        i.alias("place"), F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))).alias("rest")))


def misspelt_keywords(products: DataFrame, keywords: DataFrame, categories: DataFrame) -> DataFrame:
    """Words of product texts that are one letter away from a word of a keyword, with their number of products.

    Such words meet in an equi-join: one of them is the other without a letter, or both are equal
    without the letter at the same place. Only distinct words are looked up, not texts.
    """
    known = keyword_phrases(keywords, categories).select(F.explode(F.split("phrase", " ")).alias("known_word")).distinct()
    text = F.concat_ws(" ", F.col("name"), F.coalesce(F.col("description"), F.lit("")))
    words = products.select("product_id", F.explode(F.array_distinct(normalized_words(text))).alias("word")).distinct()
    words = words.groupBy("word").agg(F.count("*").alias("products")).join(
        known, F.col("word") == F.col("known_word"), "left_anti")

    def marks(word: str, whole: str, cut: str) -> Column:
        cuts = _without_one_letter(word)
        return F.array_distinct(F.concat(
            F.array(F.concat(F.lit(whole), F.col(word))), F.transform(cuts, lambda c: F.concat(F.lit(cut), c["rest"])),
            F.transform(cuts, lambda c: F.concat(c["place"].cast("string"), F.lit(":"), c["rest"]))))

    index = known.select("known_word", F.explode(marks("known_word", "longer:", "shorter:")).alias("mark"))
    asked = words.select("word", "products", F.explode(marks("word", "shorter:", "longer:")).alias("mark"))
    return asked.join(index, "mark").select("word", "known_word", "products").distinct()


def insert_products(batch: DataFrame, categories: DataFrame) -> DataFrame:
    """Verdict per product of a batch inserted in id order into an empty table.

    Reasons, first failing: not_null, too_long, foreign_key, unique (SKU equal, ignoring case and
    accents, to that of an accepted row with a lower id). Refused rows claim no SKU.
    """
    required = ["product_id", "name", "sku", "unit_price", "reorder_level"]
    known = categories.select("category_id", F.lit(True).alias("_known")).filter("category_id IS NOT NULL").distinct()
    early = (F.when(F.array_contains(F.array(*[F.col(c).isNull() for c in required]), True), "not_null")
             .when((F.char_length("name") > 100) | (F.char_length("sku") > 50), "too_long")
             .when(F.col("category_id").isNotNull() & F.col("_known").isNull(), "foreign_key"))
    rows = batch.join(known, "category_id", "left").select("product_id", ci_ai("sku").alias("_sku"), early.alias("_early"))
    owners = rows.filter("_early IS NULL").groupBy("_sku").agg(F.min("product_id").alias("_owner"))
    reason = F.coalesce("_early", F.when(F.col("product_id") != F.col("_owner"), "unique"))
    return rows.join(owners, "_sku", "left").select("product_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def touch_updated_at(before: DataFrame, after: DataFrame, now: Column,
                     key: str = "product_id", stamp: str = "updated_at",
                     ignore: tuple[str, ...] = ("created_at",)) -> DataFrame:
    """``updated_at`` after an edit: ``now`` where another column changed, else the old value.

    NULL equals NULL and strings compare exactly. Rows new in ``after`` take ``now``.
    """
    compared = [c for c in after.columns if c not in (key, stamp, *ignore)]
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in compared],
                      F.col(stamp).alias("_b_stamp"), F.lit(True).alias("_b_exists"))
    joined = after.select(key, *compared).join(b, key, "left")
    changed = F.col("_b_exists").isNull()
    for c in compared:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    return joined.select(key, F.when(changed, now.cast("timestamp_ntz"))
                         .otherwise(F.col("_b_stamp")).alias(stamp))
