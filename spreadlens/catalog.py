"""Named jobs over a folder of tables: each takes ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``: ``capture_lines``,
``stored_posts``, ``stored_history``, ``cascade_links``, ``post_patches`` and
``feature_points``. Jobs that write tables put them in a fresh folder under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlens.operators import accounts, agreement, bursts, cascade, folding, metrics, observations, ranking
from spreadlens.plans import ingest as ingest_plan
from spreadlens.session import run_folder
from spreadlens.sources import capture, tables


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = capture.capture_clean(_t(spark, data_dir, "capture_lines"))
    return capture.raw_load(kept)[0]


def _state(spark: SparkSession, data_dir: str) -> ingest_plan.BatchState:
    return ingest_plan.batch_state(_t(spark, data_dir, "capture_lines"))


# ---------------------------------------------------------------- capture and ingest

def capture_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the JSON-looking lines of every capture file and write them as text per file."""
    kept = capture.capture_clean(_t(spark, data_dir, "capture_lines"))
    capture.write_capture_text(kept, f"{run_folder(spark, 'capture_clean')}/json_lines")
    return kept


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse kept lines into envelopes, writing accepted envelopes and rejects."""
    out = run_folder(spark, "raw_load")
    kept = capture.capture_clean(_t(spark, data_dir, "capture_lines"))
    accepted, rejects = capture.raw_load(kept)
    rejects.write.parquet(f"{out}/rejects")
    accepted.write.parquet(f"{out}/envelopes")
    return spark.read.parquet(f"{out}/envelopes").select(*capture.RAW_LOAD_COLUMNS)


def chain_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain of statuses each accepted line carries, innermost at position 0."""
    return observations.chain_unnest(_envelopes(spark, data_dir))


def post_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-retweet observation as a first-pass post row."""
    return observations.post_flatten(observations.observations(_envelopes(spark, data_dir)))


def post_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post, fixed by its first observation."""
    return folding.post_dedup(_state(spark, data_dir).posts)


def counter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters merged over all observations of each post."""
    return folding.counter_merge(_state(spark, data_dir).posts)


def retweet_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first retweet of each (target, user)."""
    return folding.retweet_dedup(_state(spark, data_dir).retweets)


def interaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RT, QT and RP rows a capture batch records."""
    st = _state(spark, data_dir)
    return folding.interaction_rows(folding.retweet_dedup(st.retweets), folding.post_dedup(st.posts))


def visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Potential audience of every captured post."""
    return ingest_plan.captured_audience(_t(spark, data_dir, "capture_lines"))


def ratio_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """RS of every captured post, from the observation that last raised a counter."""
    return folding.ratio_success(_state(spark, data_dir).posts)


def capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest: posts, interactions, edges, vertices and rejects, written as tables."""
    out = ingest_plan.capture_ingest(_t(spark, data_dir, "capture_lines"), run_folder(spark, "capture_ingest"))
    return ingest_plan.ingest_view(out["posts"])


def top_audience_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 captured posts with the largest potential audience."""
    return ingest_plan.top_audience_posts(ingest_plan.captured_audience(_t(spark, data_dir, "capture_lines")), 20)


def filter_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted envelopes under each kind they meet."""
    return observations.filter_by_kind(_envelopes(spark, data_dir))


def corpus_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted envelopes counted in total and by kind."""
    return observations.corpus_census(_envelopes(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted envelopes by kind for each hour of arrival, to watch the stream's load."""
    return observations.hourly_volume(_envelopes(spark, data_dir))


def volume_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted envelopes by language, kind and part of day, with all subtotals."""
    return observations.volume_breakdown(_envelopes(spark, data_dir))


def post_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweet, quote and reply flags of each accepted envelope."""
    return observations.post_classify(_envelopes(spark, data_dir))


def origin_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin status of each envelope and whether it is stored."""
    return observations.origin_resolve(_envelopes(spark, data_dir), _t(spark, data_dir, "stored_posts"))


# ---------------------------------------------------------------- cascade graph

def cascade_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges built from the recorded interactions."""
    return cascade.cascade_edges(_t(spark, data_dir, "stored_history"))


def cascade_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of the stored graph with root, post and placeholder flags."""
    return cascade.cascade_vertices(_t(spark, data_dir, "stored_posts"), _t(spark, data_dir, "cascade_links"))


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contradictions between the stored posts, interactions and cascade edges."""
    return cascade.store_audit(*[_t(spark, data_dir, name) for name in ("stored_posts", "stored_history", "cascade_links")])


def cascade_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge below every root, once per root."""
    return cascade.expand_from_roots(_t(spark, data_dir, "cascade_links"))


def isolated_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts that touch no edge."""
    return cascade.isolated_roots(_t(spark, data_dir, "stored_posts"), _t(spark, data_dir, "cascade_links"))


def muffled_discussion(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD of every vertex with descendants."""
    return cascade.muffled_discussion(_t(spark, data_dir, "cascade_links"))


def pure_discussion(spark: SparkSession, data_dir: str) -> DataFrame:
    """PD of every vertex with descendants."""
    return cascade.pure_discussion(_t(spark, data_dir, "cascade_links"))


def harmonic_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonic visibility of every vertex with descendants."""
    return cascade.harmonic_visibility(_t(spark, data_dir, "cascade_links"))


def cascade_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD and PD on every vertex, also written onto the posts and vertex tables."""
    from spreadlens.plans.scoring import attach_job

    return attach_job(_t(spark, data_dir, "stored_posts"), _t(spark, data_dir, "cascade_links"), run_folder(spark, "cascade_attach"))


def cascade_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ancestors of every child, with nearest and farthest distance."""
    return cascade.ancestors(_t(spark, data_dir, "cascade_links"))


def cascade_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """All descendants of every parent, with shallowest distance and path count."""
    return cascade.descendants(_t(spark, data_dir, "cascade_links"))


def cascade_graft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add recorded edges missing from the graph; recompute roots and depths."""
    links = _t(spark, data_dir, "cascade_links")
    recorded = cascade.cascade_edges(_t(spark, data_dir, "stored_history"))
    merged, out = cascade.cascade_graft(links, recorded)
    merged.write.parquet(f"{run_folder(spark, 'cascade_graft')}/edges")
    return out


def cascade_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vertices at each shortest distance below every root."""
    return cascade.root_depth_profile(_t(spark, data_dir, "cascade_links"))


def cascade_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded interactions per cascade and hour since its root was posted."""
    return cascade.cascade_growth(
        _t(spark, data_dir, "cascade_links"), _t(spark, data_dir, "stored_history"), _t(spark, data_dir, "stored_posts")
    )


def cascade_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cascade: its interactions and the hour by which half of them had arrived."""
    return cascade.cascade_half_life(cascade_growth(spark, data_dir))


def cascade_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cascade: its best three hours in a row and its steepest rise from one hour to the next."""
    return cascade.cascade_momentum(_t(spark, data_dir, "cascade_links"), _t(spark, data_dir, "stored_history"))


def deletion_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the statuses that delete notices name from captured lines and stored tables; count what went."""
    from spreadlens.plans.deletions import deletion_purge as job

    names = ("capture_lines", "stored_posts", "stored_history", "cascade_links")
    return job(*[_t(spark, data_dir, name) for name in names], run_folder(spark, "deletion_purge"))


# ---------------------------------------------------------------- accounts

def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by influence, where being spread by influential accounts counts more."""
    return accounts.account_influence(_t(spark, data_dir, "stored_history"), _posts(spark, data_dir))


def spreader_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follower count of each spreader, as last seen when it acted."""
    seen = accounts.follower_sightings(_posts(spark, data_dir), chain_unnest(spark, data_dir))
    return accounts.spreader_followers(_t(spark, data_dir, "stored_history"), seen)


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that repeatedly retweet the same posts within a minute of each other."""
    return accounts.coordinated_accounts(_t(spark, data_dir, "stored_history"))


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of interactions around each post without a half-hour break, read as a stream."""
    from spreadlens.streaming.activity import stream_bursts

    return stream_bursts(spark, f"{data_dir.rstrip('/')}/stored_history.parquet", run_folder(spark, "activity_bursts"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured statuses per hashtag in every sliding hour, read as a stream."""
    from spreadlens.streaming.activity import trending_hashtags as job

    return job(spark, f"{data_dir.rstrip('/')}/capture_lines.parquet", run_folder(spark, "trending_hashtags"))


# ---------------------------------------------------------------- scoring and reports

def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored stored posts, written once so that every later scan reads the result."""
    from spreadlens.session import cut_lineage

    links = _t(spark, data_dir, "cascade_links")
    return cut_lineage(metrics.score_posts(_t(spark, data_dir, "stored_posts"), cascade.discussion_measures(links)))


def ratio_success_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSA of every stored post, always recomputed."""
    return metrics.ratio_success_absolute(_t(spark, data_dir, "stored_posts"))


def metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and count of each success metric over stored posts."""
    links = _t(spark, data_dir, "cascade_links")
    scored = metrics.scored_metrics(_t(spark, data_dir, "stored_posts"), cascade.discussion_measures(links))
    return metrics.metric_bounds(scored)


def metric_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five metrics of every stored post scaled to [0, 1]."""
    return _scored(spark, data_dir).select(
        "post_id", "rs_normalized", "rsa_normalized", "visibility_normalized", "md_normalized", "pd_normalized"
    )


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """AVG_M of every stored post."""
    return _scored(spark, data_dir).select("post_id", "avg_m")


def scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored post and write the scored posts and vertex tables."""
    from spreadlens.plans.scoring import scoring_run as job

    scored = job(_t(spark, data_dir, "stored_posts"), _t(spark, data_dir, "cascade_links"), run_folder(spark, "scoring_run"))
    return scored.select(
        "post_id", "rsa", "md", "pd", "rs_normalized", "rsa_normalized", "visibility_normalized",
        "md_normalized", "pd_normalized", "avg_m",
    )


def metric_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of each pair of success metrics over all stored posts."""
    scored = metrics.scored_metrics(_posts(spark, data_dir), cascade.discussion_measures(_t(spark, data_dir, "cascade_links")))
    return agreement.rank_agreement(scored, ("rs", "rsa", "visibility_value", "md", "pd"))


def refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the capture lines into the stored tables and score every post afresh."""
    from spreadlens.plans.scoring import refresh_run as job

    names = ("capture_lines", "stored_posts", "stored_history", "cascade_links")
    return job(*[_t(spark, data_dir, name) for name in names], run_folder(spark, "refresh_run"))


def word_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: the stored posts that use it, how many of them succeed, and their mean AVG_M."""
    scored = _scored(spark, data_dir)
    return metrics.word_success(scored, metrics.success_label(scored))


def hashtag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of accounts that spread each hashtag, per day and overall."""
    from spreadlens.plans.audience import hashtag_audience as job

    return job(_t(spark, data_dir, "capture_lines"), _posts(spark, data_dir), _t(spark, data_dir, "stored_history"), run_folder(spark, "hashtag_audience"))


def top_k_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best stored posts by AVG_M."""
    return ranking.top_k(_scored(spark, data_dir), "avg_m", 20)


def cross_metric_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of every post under each of the five metrics."""
    return ranking.cross_metric_rank(_scored(spark, data_dir))


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metric's top ten with all values and positions, also written as text."""
    rows = ranking.rank_report_rows(_scored(spark, data_dir))
    ranking.write_rank_report(rows, f"{run_folder(spark, 'rank_report')}/report")
    return rows


def lookalike_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts resembling the 20 best by AVG_M."""
    return ranking.lookalike_pairs(_scored(spark, data_dir))


def lookalike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of resembling posts per top post."""
    return ranking.lookalike_counts(ranking.lookalike_pairs(_scored(spark, data_dir)))


def lookalike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-alike counts of the 20 best posts, written as a text report."""
    from spreadlens.plans.reports import lookalike_report as job

    return job(_scored(spark, data_dir), run_folder(spark, "lookalike_report"))


def author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, total and best visibility, total PD and best AVG_M."""
    return metrics.author_reach(_scored(spark, data_dir))


def author_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: cascades rooted at their posts and the largest PD and MD among them."""
    vertices = cascade.cascade_vertices(_t(spark, data_dir, "stored_posts"), _t(spark, data_dir, "cascade_links"))
    return metrics.author_cascades(_scored(spark, data_dir), vertices)


def language_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: stored posts, total visibility and mean AVG_M."""
    return metrics.language_reach(_scored(spark, data_dir))


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: posts carrying it, their total visibility and best AVG_M."""
    return metrics.hashtag_reach(_scored(spark, data_dir))


def mention_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mentioned account: posts mentioning it and their total visibility."""
    return metrics.mention_reach(_scored(spark, data_dir))


def success_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-fifth cut-off of AVG_M."""
    return metrics.success_threshold_approx(_scored(spark, data_dir))


def success_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for posts whose AVG_M reaches the exact top-fifth cut-off."""
    return metrics.success_label(_scored(spark, data_dir))


# ---------------------------------------------------------------- features and splits

def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "stored_posts")


def text_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every stored post without links and a reply's leading mentions."""
    from spreadlens.operators import features

    return features.text_characters(_posts(spark, data_dir))


def text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count of every stored post without links and a reply's leading mentions."""
    from spreadlens.operators import features

    return features.text_terms(_posts(spark, data_dir))


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 presence features of every stored post."""
    from spreadlens.operators import features

    return features.presence_flags(_posts(spark, data_dir))


def daypart_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part of day (UTC) in which each stored post was created."""
    from spreadlens.operators import features

    return features.daypart_flags(_posts(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute of day, weekday, month and day of year of each stored post."""
    from spreadlens.operators import features

    return features.calendar_features(_posts(spark, data_dir))


def feature_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters, terms and followers min-max scaled; the bounds are written too."""
    from spreadlens.operators import features

    scaled, bounds = features.feature_scale(_posts(spark, data_dir))
    bounds.write.parquet(f"{run_folder(spark, 'feature_scale')}/bounds")
    return scaled


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 model inputs of every stored post, in order."""
    from spreadlens.operators import features

    return features.feature_rows(_posts(spark, data_dir))[0]


def feature_vector_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unscaled ten-feature variant of every stored post."""
    from spreadlens.operators import features

    return features.feature_vector_raw(_posts(spark, data_dir))


def regression_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized PD as the regression label, posts without it dropped."""
    from spreadlens.operators import features

    return features.regression_label(_scored(spark, data_dir), "pd_normalized")


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test part of every stored post, 60 / 20 / 20."""
    from spreadlens.operators import splits

    return splits.split_random(_posts(spark, data_dir).select("post_id"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.success_label(_scored(spark, data_dir))


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class 60 / 20 / 20 split of the posts labelled by success."""
    from spreadlens.operators import splits

    return splits.split_stratified(_labelled(spark, data_dir)).select("post_id", "label", "split")


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts per split part and for their union."""
    from spreadlens.operators import splits

    return splits.split_audit(splits.split_stratified(_labelled(spark, data_dir)))


# ---------------------------------------------------------------- sources, lookups, updates

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """English stored posts created from 2026-10-03 (inclusive) to 2026-10-06 (exclusive)."""
    pred = tables.posts_in_window("en", "2026-10-03T00:00:00Z", "2026-10-06T00:00:00Z")
    return tables.table_scan(_posts(spark, data_dir), pred, ["post_id", "created_at", "lang", "text", "retweet_count"])


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored interactions with those of the capture batch appended."""
    out = f"{run_folder(spark, 'table_append')}/interactions"
    _t(spark, data_dir, "stored_history").write.parquet(out)
    new_rows = interaction_history(spark, data_dir)
    return tables.table_append(new_rows, out)


def libsvm_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature points in libsvm text form as dense columns."""
    return tables.libsvm_points(_t(spark, data_dir, "feature_points"))


def post_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts for the ids that the patch table names."""
    from spreadlens.operators import lookups

    return lookups.post_lookup(_posts(spark, data_dir), _t(spark, data_dir, "post_patches"))


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded interactions aimed at the most targeted post."""
    from spreadlens.operators import lookups

    history = _t(spark, data_dir, "stored_history")
    return lookups.history_lookup(history, target_id=lookups.busiest_target(history))


def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts with the patch table applied, written as a new snapshot."""
    from spreadlens.operators import lookups
    from spreadlens.session import write_table

    updated = lookups.keyed_update(_posts(spark, data_dir), _t(spark, data_dir, "post_patches"))
    snap = write_table(updated, f"{run_folder(spark, 'keyed_update')}/posts")
    return snap.select("post_id", *lookups.PATCHABLE)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the capture lines into the stored posts and interactions."""
    posts, _ = ingest_plan.incremental_ingest(
        _t(spark, data_dir, "capture_lines"),
        _posts(spark, data_dir),
        _t(spark, data_dir, "stored_history"),
        run_folder(spark, "incremental_ingest"),
    )
    return posts.select(*ingest_plan.INCREMENTAL_COLUMNS)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental ingest with the capture lines read as a stream."""
    from spreadlens.streaming.ingest import stream_ingest as job

    posts, _ = job(
        spark,
        f"{data_dir.rstrip('/')}/capture_lines.parquet",
        _posts(spark, data_dir),
        _t(spark, data_dir, "stored_history"),
        run_folder(spark, "stream_ingest"),
    )
    return posts.select(*ingest_plan.INCREMENTAL_COLUMNS)


# ---------------------------------------------------------------- models

def _model_table(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    from spreadlens.plans import modeling

    return modeling.model_table(_scored(spark, data_dir), out)


def _train(spark: SparkSession, data_dir: str, family: str, target: str) -> DataFrame:
    from spreadlens.plans import modeling

    out = run_folder(spark, f"train_{family}")
    return modeling.train_one(_model_table(spark, data_dir, out), family, target, out)


def train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalized linear regressions of normalized PD; test predictions of the best."""
    return _train(spark, data_dir, "linear", "pd_normalized")


def train_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalized linear regressions of normalized PD; test predictions of the best."""
    return _train(spark, data_dir, "glm", "pd_normalized")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forests of normalized PD; test predictions of the best."""
    return _train(spark, data_dir, "forest", "pd_normalized")


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes of post success; test predictions."""
    return _train(spark, data_dir, "naive_bayes", "success_label")


def train_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear support vector classifier of post success; test predictions."""
    return _train(spark, data_dir, "svc", "success_label")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of post success; test predictions."""
    return _train(spark, data_dir, "logistic", "success_label")


def holdout_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-regression candidates scored on the validation part; the best is chosen."""
    from spreadlens.plans import modeling

    return modeling.holdout_select(_model_table(spark, data_dir, run_folder(spark, "holdout_select")))


def kfold_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validated choice of linear-regression parameters; the choice is refit and saved."""
    from spreadlens.models import training as tr
    from spreadlens.plans import modeling

    out = run_folder(spark, "kfold_select")
    rows = modeling.target_rows(_model_table(spark, data_dir, out), "pd_normalized")
    rows = rows.where(F.col("split").isin("train", "validation")).drop("split")
    table, best = tr.kfold_select(rows)
    if best is not None:
        tr.save(tr.pipeline("linear", best).fit(rows), f"{out}/models/pd_normalized/linear_kfold")
    return table


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the chosen PD model's predictions on the test part."""
    from spreadlens.models.evaluation import regression_metrics as score
    from spreadlens.operators.splits import split_random

    return score(split_random(model_scoring_run(spark, data_dir)).where(F.col("split") == "test"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas under ROC and PR of the logistic success classifier on the test part."""
    from spreadlens.models.evaluation import classification_metrics as score

    return score(_train(spark, data_dir, "logistic", "success_label"), "label", "probability")


def _store(spark: SparkSession, data_dir: str):
    from spreadlens.plans import modeling

    return modeling.ModelStore(spark, data_dir, lambda: _scored(spark, data_dir))


def model_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every family for every target, choose on validation, save models and leaderboard."""
    return _store(spark, data_dir).train()


def model_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict normalized PD for every stored post with the chosen saved model."""
    from spreadlens.plans import modeling

    store = _store(spark, data_dir)
    board = store.ensure(("pd_normalized",))
    return modeling.model_scoring_run(store.current(), board, store.models, run_folder(spark, "model_scoring_run"), "pd_normalized")


def new_post_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict normalized PD for newly captured posts with the model saved for the stored ones."""
    from spreadlens.plans import modeling

    lines = _t(spark, data_dir, "capture_lines")
    return modeling.forecast_new_posts(_store(spark, data_dir), lines, _posts(spark, data_dir), run_folder(spark, "new_post_forecast"))


def early_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast recent posts' spread after a day from their first hour."""
    from spreadlens.plans.forecast import early_forecast as job

    return job(_posts(spark, data_dir), _t(spark, data_dir, "stored_history"), run_folder(spark, "early_forecast"))


def model_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation scores of each family's kept model per target; best per metric."""
    from spreadlens.plans import modeling

    store = _store(spark, data_dir)
    store.ensure()
    return modeling.model_compare(store.table(), store.models)


def load_or_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each family's model per target, or train, test and save it."""
    from spreadlens.plans import modeling

    store = _store(spark, data_dir)
    return modeling.load_or_train(store.table(), store.models)


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-part predictions of the best PD model, as a table."""
    from spreadlens.models import training as tr
    from spreadlens.plans import modeling

    store = _store(spark, data_dir)
    board = store.ensure(("pd_normalized",))
    family = modeling.chosen_family(board, "pd_normalized")
    model = tr.load(f"{store.models}/pd_normalized/{family}")
    _, _, test = modeling.parts(modeling.target_rows(store.table(), "pd_normalized"))
    return modeling.batch_predict(model, test, classifier=False)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalized least-squares fit of the labelled sparse points."""
    from spreadlens.plans import modeling

    return modeling.model_summary(libsvm_load(spark, data_dir))[0]


# ---------------------------------------------------------------- reference SQL

# Jobs whose result a DuckDB query over the input tables states; the files lie
# beside the code of the operators they check. The streamed ingest must end
# where one incremental ingest of all lines ends, so both share one query.
REFERENCE_SQL: dict[str, str] = {
    "author_cascades": "operators/author_cascades.sql",
    "author_reach": "operators/author_reach.sql",
    "calendar_features": "operators/calendar_features.sql",
    "capture_clean": "sources/capture_clean.sql",
    "capture_ingest": "operators/capture_ingest.sql",
    "cascade_ancestors": "operators/cascade_ancestors.sql",
    "cascade_attach": "operators/cascade_attach.sql",
    "cascade_depth_profile": "operators/cascade_depth_profile.sql",
    "cascade_descendants": "operators/cascade_descendants.sql",
    "cascade_edges": "operators/cascade_edges.sql",
    "cascade_expand": "operators/cascade_expand.sql",
    "cascade_graft": "operators/cascade_graft.sql",
    "cascade_growth": "operators/cascade_growth.sql",
    "cascade_half_life": "operators/cascade_half_life.sql",
    "cascade_vertices": "operators/cascade_vertices.sql",
    "chain_unnest": "operators/chain_unnest.sql",
    "composite_score": "operators/composite_score.sql",
    "corpus_census": "operators/corpus_census.sql",
    "counter_merge": "operators/counter_merge.sql",
    "cross_metric_rank": "operators/cross_metric_rank.sql",
    "daypart_flags": "operators/daypart_flags.sql",
    "feature_scale": "operators/feature_scale.sql",
    "feature_vector": "operators/feature_vector.sql",
    "feature_vector_raw": "operators/feature_vector_raw.sql",
    "filter_by_kind": "operators/filter_by_kind.sql",
    "harmonic_visibility": "operators/harmonic_visibility.sql",
    "hashtag_reach": "operators/hashtag_reach.sql",
    "history_lookup": "operators/history_lookup.sql",
    "hourly_volume": "operators/hourly_volume.sql",
    "incremental_ingest": "plans/incremental_ingest.sql",
    "interaction_history": "operators/interaction_history.sql",
    "isolated_roots": "operators/isolated_roots.sql",
    "keyed_update": "operators/keyed_update.sql",
    "language_reach": "operators/language_reach.sql",
    "libsvm_load": "sources/libsvm_load.sql",
    "lookalike_counts": "operators/lookalike_counts.sql",
    "lookalike_pairs": "operators/lookalike_pairs.sql",
    "lookalike_report": "operators/lookalike_report.sql",
    "mention_reach": "operators/mention_reach.sql",
    "metric_bounds": "operators/metric_bounds.sql",
    "metric_normalize": "operators/metric_normalize.sql",
    "muffled_discussion": "operators/muffled_discussion.sql",
    "origin_resolve": "operators/origin_resolve.sql",
    "post_classify": "operators/post_classify.sql",
    "post_dedup": "operators/post_dedup.sql",
    "post_flatten": "operators/post_flatten.sql",
    "post_lookup": "operators/post_lookup.sql",
    "presence_flags": "operators/presence_flags.sql",
    "pure_discussion": "operators/pure_discussion.sql",
    "rank_report": "operators/rank_report.sql",
    "ratio_success": "operators/ratio_success.sql",
    "ratio_success_absolute": "operators/ratio_success_absolute.sql",
    "raw_load": "sources/raw_load.sql",
    "regression_label": "operators/regression_label.sql",
    "retweet_dedup": "operators/retweet_dedup.sql",
    "scoring_run": "operators/scoring_run.sql",
    "split_audit": "operators/split_audit.sql",
    "split_random": "operators/split_random.sql",
    "split_stratified": "operators/split_stratified.sql",
    "store_audit": "operators/store_audit.sql",
    "stream_ingest": "plans/incremental_ingest.sql",
    "success_label": "operators/success_label.sql",
    "table_append": "sources/table_append.sql",
    "table_scan": "sources/table_scan.sql",
    "text_characters": "operators/text_characters.sql",
    "text_terms": "operators/text_terms.sql",
    "top_audience_posts": "operators/top_audience_posts.sql",
    "top_k_by_metric": "operators/top_k_by_metric.sql",
    "visibility": "operators/visibility.sql",
}


def reference_sql() -> dict[str, str]:
    """Job name to the text of its reference SQL."""
    from importlib import resources

    root = resources.files("spreadlens")
    return {name: root.joinpath(rel).read_text() for name, rel in sorted(REFERENCE_SQL.items())}
