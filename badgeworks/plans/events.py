"""Reports over the canonical event table of a table folder.

Each job reads `access_events` from `root`, cleans it with
`canonical_events` and applies one operator with its default parameters.
It names the columns that the operator reads, so the others are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from badgeworks.operators import anomalies, behavior, clean, queries, security, trends
from badgeworks.tables import canonical


def event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals: counts, distinct entities, rates, time range, busiest person and door."""
    return queries.event_summary(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result"))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline: totals, busiest person and door, score and risk cards."""
    return queries.dashboard_summary(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result"))


def headline_cards(spark: SparkSession, root: str) -> DataFrame:
    """Score, risk, threat and behaviour cards from the overall success rate."""
    return queries.headline_cards(canonical(spark, root, "person_id", "access_result"))


def hourly_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Events, granted and success rate per hour of day with events."""
    return queries.hourly_distribution(canonical(spark, root, "timestamp", "access_result"))


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per date: events, granted, not granted, distinct people and doors, success rate."""
    return queries.daily_metrics(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result"))


def person_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per person: counts, doors, time range, success, modal hour and day, active flag."""
    return queries.person_stats(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result"))


def door_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per door: counts, people, success, peak hour, time range, active flag."""
    return queries.door_stats(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result"))


def top_entities(spark: SparkSession, root: str) -> DataFrame:
    """Busiest people and doors, ranks 1..k each."""
    return queries.top_entities(canonical(spark, root, "person_id", "door_id"))


def result_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Count, share and success by result, day name and month, with the modal value marked."""
    return queries.result_breakdown(canonical(spark, root, "timestamp", "access_result"))


def activity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled counts for weekday × hour (168 cells) and weekday/weekend × hour (48 cells)."""
    return queries.activity_heatmap(canonical(spark, root, "timestamp"))


def person_door_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per (person, door) pair: events, success rate, first and last time."""
    return queries.person_door_matrix(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result"))


def person_door_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pairs, mean and median events per pair, the 0.9 quantile and pairs above it."""
    return queries.person_door_summary(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result"))


def describe_metric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of events per person, per door and per day."""
    return queries.describe_metric(canonical(spark, root, "timestamp", "person_id", "door_id"))


def classify_people(spark: SparkSession, root: str) -> DataFrame:
    """Activity tier by count quantiles, door spread and success band per person."""
    return queries.classify_people(canonical(spark, root, "person_id", "door_id", "access_result"))


def classify_doors(spark: SparkSession, root: str) -> DataFrame:
    """Traffic tier, success band and popularity per door."""
    return queries.classify_doors(canonical(spark, root, "person_id", "door_id", "access_result"))


def low_success(spark: SparkSession, root: str) -> DataFrame:
    """People and doors whose success rate is strictly below `below`."""
    return queries.low_success(canonical(spark, root, "person_id", "door_id", "access_result"))


def activity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histogram of events per person; all bins returned."""
    return queries.activity_histogram(canonical(spark, root, "person_id"))


def linear_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of daily events, people and success, and of hour-of-day counts."""
    return trends.linear_trend(canonical(spark, root, "timestamp", "person_id", "access_result"))


def rolling_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume with 7- and 30-point moving means (null until full) and their changes."""
    return trends.rolling_volume(canonical(spark, root, "timestamp", "person_id", "access_result"))


def volume_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of daily volume and of its day-to-day change."""
    return trends.volume_stats(canonical(spark, root, "timestamp", "person_id", "access_result"))


def growth_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Week and month growth, annualised weekly ratio and mean second difference."""
    return trends.growth_metrics(canonical(spark, root, "timestamp", "person_id", "access_result"))


def forecast_volume(spark: SparkSession, root: str) -> DataFrame:
    """Extend the daily line `horizon` days ahead with a confidence and a direction."""
    return trends.forecast_volume(canonical(spark, root, "timestamp", "person_id", "access_result"))


def peak_periods(spark: SparkSession, root: str) -> DataFrame:
    """Top hours (3), weekdays (2) and quarter-hours of day (5), with peak intensity."""
    return trends.peak_periods(canonical(spark, root, "timestamp"))


def peak_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Steadiness of hourly volume across dates and share of dates peaking at the usual hour."""
    return trends.peak_consistency(canonical(spark, root, "timestamp"))


def off_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours of day at or below the lower quartile of hourly volume, with their activity."""
    return trends.off_peak_hours(canonical(spark, root, "timestamp", "person_id", "access_result"))


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Weekday and weekend mean daily volume; strength from day-name and hour variation."""
    return trends.seasonality(canonical(spark, root, "timestamp", "person_id", "access_result"))


def temporal_spread(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed hours, distinct hours of day, hour spread and concentration."""
    return trends.temporal_spread(canonical(spark, root, "timestamp"))


def concentration(spark: SparkSession, root: str) -> DataFrame:
    """Gini index of events over people and over doors, and the busiest tenth's share."""
    return trends.concentration(canonical(spark, root, "person_id", "door_id"))


def usage_and_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Heavy, light, one-time, regular and power users, busy doors, mean span and repeat share."""
    return trends.usage_and_loyalty(canonical(spark, root, "timestamp", "person_id", "door_id"))


def trend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily and per-person volume, success overall and on the last date, mean trend strength."""
    return trends.trend_summary(canonical(spark, root, "timestamp", "person_id", "access_result"))


def bucket_trend(spark: SparkSession, root: str) -> DataFrame:
    """Count and success per epoch-aligned bucket over [as_of − hours, as_of), with the count trend's sign."""
    return trends.bucket_trend(canonical(spark, root, "timestamp", "access_result"))


def person_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Volume, span, rates, off-hours and weekend counts and day-to-day consistency."""
    return behavior.person_profiles(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result", "badge_status"))


def time_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Modal and top hours and days, hour spread and regularity."""
    return behavior.time_preferences(canonical(spark, root, "timestamp", "person_id"))


def door_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Door counts, top 3 doors, top-door share, entropy in bits and Herfindahl index."""
    return behavior.door_preferences(canonical(spark, root, "person_id", "door_id"))


def person_failures(spark: SparkSession, root: str) -> DataFrame:
    """Denials per person by hour and by door; flag when all are at one door."""
    return behavior.person_failures(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result"))


def person_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk score from denial, off-hours and bad-badge rates, boosted when far above the population."""
    return behavior.person_risk(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result", "badge_status"))


def behavior_type(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour type from relative volume and regularity, with a confidence."""
    return behavior.behavior_type(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result", "badge_status"))


def segment_people(spark: SparkSession, root: str) -> DataFrame:
    """Power, security-risk, regular, irregular and occasional users."""
    return behavior.segment_people(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result", "badge_status"))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """People, events, success and share per segment, the dominant one and how evenly people spread."""
    return behavior.segment_summary(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result", "badge_status"))


def person_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric feature vector per person; every null becomes 0."""
    return behavior.person_features(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result", "badge_status"))


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per person split at gaps strictly longer than `gap_minutes`."""
    return behavior.sessionize(canonical(spark, root, "event_id", "timestamp", "person_id", "door_id"))


def common_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Most common whole-session door paths (sessions with at least 2 events)."""
    return behavior.common_sequences(canonical(spark, root, "event_id", "timestamp", "person_id", "door_id"))


def multi_door_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean doors and mean events of sessions touching more than one door."""
    return behavior.multi_door_sessions(canonical(spark, root, "event_id", "timestamp", "person_id", "door_id"))


def pattern_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Consistency of hours and doors from normalised entropies, with population mean and sd."""
    return behavior.pattern_consistency(canonical(spark, root, "timestamp", "person_id", "door_id"))


def temporal_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Hour-of-day and weekday diversity as normalised entropies, and their mean."""
    return behavior.temporal_diversity(canonical(spark, root, "timestamp", "person_id"))


def unusual_hours_test(spark: SparkSession, root: str) -> DataFrame:
    """Two-sample Kolmogorov–Smirnov test of each person's hours against all events."""
    return behavior.unusual_hours_test(canonical(spark, root, "timestamp", "person_id"))


def failure_outliers(spark: SparkSession, root: str) -> DataFrame:
    """People whose denial rate is above 3 × the population's and above 0.1."""
    return behavior.failure_outliers(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result", "badge_status"))


def behavior_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row behaviour digest over all people."""
    return behavior.behavior_summary(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result", "badge_status"))


def failed_access_summary(spark: SparkSession, root: str) -> DataFrame:
    """Overall denials, denial rate and a risk level."""
    return security.failed_access_summary(canonical(spark, root, "access_result"))


def failure_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 (hour, day) slots and top 10 doors by denials, with distinct people."""
    return security.failure_hotspots(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result"))


def repeat_offenders(spark: SparkSession, root: str) -> DataFrame:
    """People breaking a repetition rule: denials, unauthorized events, bad badges or night activity."""
    return security.repeat_offenders(
        canonical(spark, root, "timestamp", "person_id", "door_id", "access_result", "badge_status", "entry_without_badge"))


def unauthorized_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Unauthorized attempts per door and in total, with night and weekend counts and a level."""
    return security.unauthorized_attempts(
        canonical(spark, root, "timestamp", "person_id", "door_id", "access_result", "badge_status", "entry_without_badge"))


def suspicious_timing(spark: SparkSession, root: str) -> DataFrame:
    """Night, weekend, small-hours and around-midnight counts, and rapid successions per person."""
    return security.suspicious_timing(canonical(spark, root, "event_id", "timestamp", "person_id"))


def badge_issues(spark: SparkSession, root: str) -> DataFrame:
    """Bad-badge events by status and by door (with the modal status), and the overall rate and level."""
    return security.badge_issues(canonical(spark, root, "door_id", "badge_status"))


def device_issues(spark: SparkSession, root: str) -> DataFrame:
    """Abnormal device states: counts by status, per door count and statuses, and the overall rate."""
    return security.device_issues(canonical(spark, root, "door_id", "device_status"))


def security_score(spark: SparkSession, root: str) -> DataFrame:
    """100 − 30·denied − 25·bad badge − 15·night − 10·weekend (rates), clamped and truncated; 0 on no rows."""
    return security.security_score(canonical(spark, root, "timestamp", "access_result", "badge_status"))


def threat_summary(spark: SparkSession, root: str) -> DataFrame:
    """Triggered threat indicators with severities and an overall level."""
    return security.threat_summary(canonical(spark, root, "timestamp", "access_result", "badge_status"))


def security_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Recent-window alerts: denial rate, invalid-badge rate and device issues."""
    return security.security_alerts(canonical(spark, root, "timestamp", "access_result", "badge_status", "device_status"))


def risk_gauge(spark: SparkSession, root: str) -> DataFrame:
    """Risk from denial, off-hours and weekend percentages, overall and per date."""
    return security.risk_gauge(canonical(spark, root, "timestamp", "access_result"))


def compliance(spark: SparkSession, root: str) -> DataFrame:
    """Success, business-hours and valid-badge percentages, overall and per date, with bands."""
    return security.compliance(canonical(spark, root, "timestamp", "access_result", "badge_status"))


def daily_volume_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Dates whose volume is a z-score (population sd) outlier; needs more than 2 dates."""
    return anomalies.daily_volume_outliers(canonical(spark, root, "timestamp"))


def success_rate_drops(spark: SparkSession, root: str) -> DataFrame:
    """Dates whose success rate is a low z-score outlier below 0.8."""
    return anomalies.success_rate_drops(canonical(spark, root, "timestamp", "access_result"))


def person_volume_outliers(spark: SparkSession, root: str) -> DataFrame:
    """People whose event count is a z-score (population sd) outlier; needs more than 2 people."""
    return anomalies.person_volume_outliers(canonical(spark, root, "person_id"))


def hourly_volume_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Clock hours with outlying volume on the dense, zero-filled hourly series."""
    return anomalies.hourly_volume_outliers(canonical(spark, root, "timestamp"))


def hour_of_day_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Hours of day whose total volume is an outlier (sample sd, z > 2.5)."""
    return anomalies.hour_of_day_outliers(canonical(spark, root, "timestamp"))


def after_hours_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Dates whose off-hours count exceeds mean + 2 sd of such counts and 10."""
    return anomalies.after_hours_spikes(canonical(spark, root, "timestamp"))


def weekend_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Weekend dates with more than 3 × the weekend mean and more than 20 events."""
    return anomalies.weekend_spikes(canonical(spark, root, "timestamp"))


def time_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen-minute buckets above mean + 3 sd; needs more than 10 buckets."""
    return anomalies.time_clusters(canonical(spark, root, "timestamp"))


def log_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silent periods longer than `over_hours` in the whole log."""
    return anomalies.log_gaps(canonical(spark, root, "timestamp"))


def daily_volume_bands(spark: SparkSession, root: str) -> DataFrame:
    """Dates outside the usual band of volume, under the trend and chart presets."""
    return anomalies.daily_volume_bands(canonical(spark, root, "timestamp"))


def person_volume_bands(spark: SparkSession, root: str) -> DataFrame:
    """People far busier or quieter than the rest, on the sample sd."""
    return anomalies.person_volume_bands(canonical(spark, root, "person_id"))


def sparse_hourly_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Clock hours far busier than the other hours that had events."""
    return anomalies.sparse_hourly_outliers(canonical(spark, root, "timestamp"))


def rapid_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many events follow the same person's last one within a minute, and how many people that concerns."""
    return anomalies.rapid_summary(canonical(spark, root, "event_id", "timestamp", "person_id", "door_id"))


def rapid_attempts(spark: SparkSession, root: str) -> DataFrame:
    """People with gaps strictly under `within_seconds` between consecutive attempts."""
    return anomalies.rapid_attempts(canonical(spark, root, "event_id", "timestamp", "person_id", "door_id"))


def door_hopping(spark: SparkSession, root: str) -> DataFrame:
    """People switching doors rapidly, under the main and rapid-sequence presets."""
    return anomalies.door_hopping(canonical(spark, root, "event_id", "timestamp", "person_id", "door_id"))


def location_diversity(spark: SparkSession, root: str) -> DataFrame:
    """People using more distinct doors than mean + 2 sd."""
    return anomalies.location_diversity(canonical(spark, root, "person_id", "door_id"))


def pattern_drift(spark: SparkSession, root: str) -> DataFrame:
    """People whose recent hour-of-day histogram drifts from their earlier one (Hellinger affinity < 0.5)."""
    return anomalies.pattern_drift(canonical(spark, root, "event_id", "timestamp", "person_id"))


def repeated_failures(spark: SparkSession, root: str) -> DataFrame:
    """People with at least 5 denials, and the doors involved."""
    return anomalies.repeated_failures(canonical(spark, root, "person_id", "door_id", "access_result"))


def door_failure_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Doors with denial rate above 0.3 and at least 5 denials."""
    return anomalies.door_failure_spikes(canonical(spark, root, "door_id", "access_result"))


def badge_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Overall bad-badge rate above 0.1, and people with at least 3 bad-badge events."""
    return anomalies.badge_anomalies(canonical(spark, root, "person_id", "badge_status"))


def device_malfunctions(spark: SparkSession, root: str) -> DataFrame:
    """Doors with at least 3 abnormal device states."""
    return anomalies.device_malfunctions(canonical(spark, root, "door_id", "device_status"))


def tailgating(spark: SparkSession, root: str) -> DataFrame:
    """Granted entries strictly less than `within_seconds` after the previous granted entry at the door."""
    return anomalies.tailgating(canonical(spark, root, "event_id", "timestamp", "person_id", "door_id", "access_result"))


def routine_breaks(spark: SparkSession, root: str) -> DataFrame:
    """People whose last three active days depart from their earlier mean by more than that mean."""
    return anomalies.routine_breaks(canonical(spark, root, "timestamp", "person_id"))


def activity_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Person-hours with more than 5 × the person's mean over active hours and more than 10 events."""
    return anomalies.activity_bursts(canonical(spark, root, "timestamp", "person_id"))


def flag_events(spark: SparkSession, root: str) -> DataFrame:
    """Per-event rule flags for off-hours, night windows and failed results (no caps)."""
    return anomalies.flag_events(canonical(spark, root, "event_id", "timestamp", "access_result"))


def hourly_features(spark: SparkSession, root: str) -> DataFrame:
    """Eleven features per active clock hour for the learned detectors."""
    return anomalies.hourly_features(canonical(spark, root, "timestamp", "person_id", "door_id", "access_result"))


def classify_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Lenient success and failure flags under the three outcome presets."""
    return clean.classify_outcome(canonical(spark, root, "event_id", "access_result"))


def keep_valid_enums(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose result and badge status are enum values; nulls fail."""
    return clean.keep_valid_enums(canonical(spark, root))


def with_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts and the weekend, business-hours and night flags."""
    return clean.with_calendar(canonical(spark, root, "event_id", "timestamp"))
