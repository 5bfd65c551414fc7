"""User, hashtag, link and conversation analytics over the post archive."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.graphs import mentions
from feedtide.graphs.communities import tag_communities
from feedtide.graphs.threads import threads
from feedtide.jobs.maintenance import PostArchive, UserSummaries
from feedtide.ml.features import term_occurrences
from feedtide.ml.segments import segment_users
from feedtide.ml.topics import compute_daily_topics
from feedtide.operators import hashtags, sketches, users
from feedtide.operators.posts import aggregate_linked_hosts, get_most_engaging_per_day
from feedtide.operators.tag_pairs import find_frequent_pairs
from feedtide.plans.training import load_dataset_stop_words
from feedtide.plans.workspace import Workspace
from feedtide.sources.dataset import read_table


def merge_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the archive, merge inserts, updates and deletes, and return the remaining posts."""
    archive = PostArchive(Workspace(spark).warehouse)
    archive.start_from(_read_posts(spark, data_dir))
    archive.merge(read_table(spark, data_dir, "status_events"))
    return archive.read().select("post_id", "username", "content", "lang", "outcome")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's post count, active days, mean post length, main language and favourites."""
    return users.build_user_profiles(_read_posts(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling seven-day and first-time active users per date."""
    return users.count_daily_active_users(_read_posts(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each weekly cohort who still post in later weeks."""
    return users.compute_weekly_retention(_read_posts(spark, data_dir))


def flooding_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with ten or more posts in any 60-second window."""
    return users.find_flooding_users(_read_posts(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by posting volume and behaviour."""
    return segment_users(_read_posts(spark, data_dir))


def top_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used hashtags per date."""
    return hashtags.get_top_tags_per_day(_read_posts(spark, data_dir))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trending hashtags per hour, using the preceding day as the baseline."""
    return hashtags.find_trending_tags(_read_posts(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least three posts, with their lift."""
    return find_frequent_pairs(_read_posts(spark, data_dir))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into communities by co-occurrence frequency."""
    return tag_communities(_read_posts(spark, data_dir))


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts per date and language by favourites and reblogs."""
    return get_most_engaging_per_day(_read_posts(spark, data_dir))


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and users per linked host."""
    return aggregate_linked_hosts(_read_posts(spark, data_dir))


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the mention graph."""
    return mentions.influence(_read_posts(spark, data_dir))


def mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual-mention graph."""
    return mentions.mutual_mention_components(_read_posts(spark, data_dir))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread root, reply depth and thread size for each post."""
    return threads(_read_posts(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per date and language, then estimate daily, weekly and monthly active users from them."""
    summaries = UserSummaries(Workspace(spark).warehouse)
    summaries.refresh(_read_posts(spark, data_dir))
    return summaries.active_users()


def approx_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post length percentiles per language."""
    return sketches.estimate_length_percentiles(_read_posts(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that make up at least 0.2% of the English feed, with estimated counts."""
    return sketches.estimate_frequent_terms(
        term_occurrences(
            _read_posts(spark, data_dir), load_dataset_stop_words(spark, data_dir)
        )
    )


def feed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ten topics from English posts and return each topic's daily share of the feed."""
    return compute_daily_topics(
        _read_posts(spark, data_dir), load_dataset_stop_words(spark, data_dir)
    )


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")
