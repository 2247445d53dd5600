"""Channel classification and audit queries for the default rules and draft rule sets."""

from pyspark.sql import DataFrame, SparkSession

from channelmill.analytics import rule_audits
from channelmill.functions.text import fill_not_set
from channelmill.operators.rule_sets import apply_rule_sets, classify_sources
from channelmill.operators.source_recovery import recover_sources
from channelmill.plans import sql_parts as sql
from channelmill.plans.inputs import read_facts, read_tables
from channelmill.sources.tables import read_table

_DRAFT_CHANNELS = f"""sources AS (
    SELECT DISTINCT {sql.filled("source_medium")} AS source_medium FROM report_rows),
drafts AS (
    SELECT rule_set, list({{'id': rule_id, 'mode': match_mode, 'channel': channel,
        'terms': [lower(term) FOR term IN terms IF term <> '']}}
        ORDER BY priority, rule_id) AS rules
    FROM channel_rules GROUP BY ALL),
draft_channels AS (
    SELECT draft.rule_set, source_medium, winner.id AS rule_id,
        coalesce(winner.channel, 'Others') AS channel_group
    FROM (
        SELECT *, [rule FOR rule IN draft.rules IF CASE rule.mode
            WHEN 'equals' THEN list_contains(rule.terms, text)
            WHEN 'any' THEN list_bool_or([contains(text, term) FOR term IN rule.terms])
            WHEN 'all' THEN list_bool_and([contains(text, term) FOR term IN rule.terms])
        END][1] AS winner
        FROM (
            SELECT source_medium, lower(source_medium) AS text,
                unnest((SELECT list(drafts) FROM drafts)) AS draft
            FROM sources)))"""


def classify_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source/medium's channel and first matching rule under the default rules."""
    return classify_sources(read_table(spark, data_dir, "report_rows"))


CLASSIFY_CHANNELS_SQL = f"""
SELECT {sql.filled("source_medium")} AS source_medium, {sql.first_matching_rule()} AS rule_no,
    {sql.classify_channel()} AS channel_group, count(*) AS row_count
FROM report_rows GROUP BY ALL
"""


def classify_with_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source/medium's channel under every rule set in the rules table."""
    report_rows, rules = read_tables(spark, data_dir, "report_rows", "channel_rules")
    sources = report_rows.select(
        fill_not_set("source_medium").alias("source_medium")
    ).distinct()
    classified = apply_rule_sets(sources, rules)
    return classified.select("rule_set", "source_medium", "rule_id", "channel_group")


CLASSIFY_WITH_RULE_SETS_SQL = f"WITH {_DRAFT_CHANNELS} FROM draft_channels"


def unclassified_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that default to Others because no rule matches."""
    return rule_audits.find_unclassified_sources(read_facts(spark, data_dir))


UNCLASSIFIED_SOURCES_SQL = f"""
WITH {sql.FACTS}
SELECT lower(source_medium) AS source_key, count(DISTINCT source_medium) AS spellings,
    count(DISTINCT property_id) AS property_count, min(report_date) AS first_date,
    max(report_date) AS last_date, {sql.FACT_SUMS}
FROM facts WHERE {sql.first_matching_rule()} IS NULL GROUP BY ALL
"""


def rule_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which default rules shadow lower-priority rules, and how much traffic is affected."""
    return rule_audits.find_rule_overlaps(read_facts(spark, data_dir))


RULE_OVERLAP_AUDIT_SQL = f"""
WITH {sql.FACTS}
SELECT {sql.first_matching_rule()} AS winning_rule, matching_rule,
    count(DISTINCT source_medium) AS source_count, count(*) AS fact_count, {sql.SESSIONS_SUM},
    {sql.REVENUE_SUM}
FROM (SELECT *, unnest(range(1, 10))::INT AS matching_rule FROM facts)
WHERE {sql.match_rules()}[matching_rule]
GROUP BY ALL
"""


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much traffic and revenue each draft rule set would move between channels."""
    rules = read_table(spark, data_dir, "channel_rules")
    return rule_audits.compute_rule_change_impact(read_facts(spark, data_dir), rules)


RULE_CHANGE_IMPACT_SQL = f"""
WITH {sql.FACTS}, {_DRAFT_CHANNELS}
SELECT rule_set, facts.channel_group AS old_channel, draft_channels.channel_group AS new_channel,
    old_channel <> new_channel AS changed, count(DISTINCT source_medium) AS source_count,
    count(*) AS fact_count, {sql.FACT_SUMS}
FROM facts JOIN draft_channels USING (source_medium)
GROUP BY ALL
"""


def recover_missing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sources for landing hits in the Not Set channel from the page URL and referrer."""
    return recover_sources(read_table(spark, data_dir, "hits"))


def _tag_sql(name: str) -> str:
    value = f"[tag FOR tag IN tags IF starts_with(tag, '{name}=')][1][{len(name) + 2}:]"
    return f"""CASE WHEN regexp_full_match({value}, '([^%]|%[0-9A-Fa-f]{{2}})+')
        THEN try(url_decode(replace({value}, '+', ' '))) END"""


RECOVER_MISSING_SOURCES_SQL = f"""
WITH {sql.UNIQUE_HITS},
landings AS (
    SELECT hit_id, split_part(page_url, '#', 1) AS address,
        if(contains(address, '?'), split(address[strpos(address, '?') + 1:], '&'), []) AS tags,
        lower(regexp_extract(page_url, '://([^/:?#]*)', 1)) AS host,
        lower(regexp_extract(referrer, '://([^/:?#]*)', 1)) AS came_from
    FROM unique_hits WHERE page_url IS NOT NULL AND channel_group = 'Not Set'),
tagged AS (
    SELECT *, {_tag_sql("utm_source")} AS source, {_tag_sql("utm_medium")} AS medium,
        {_tag_sql("utm_campaign")} AS campaign
    FROM landings),
recovered AS (
    SELECT hit_id, CASE WHEN source IS NOT NULL THEN source || ' / ' || coalesce(medium, '(none)')
            WHEN came_from NOT IN ('', host) THEN came_from || ' / referral'
            ELSE '(direct) / (none)' END AS source_medium,
        coalesce(campaign, '(not set)') AS campaign
    FROM tagged)
SELECT *, {sql.classify_channel()} AS channel_group FROM recovered
"""
