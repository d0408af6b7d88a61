"""Every job by name, for the command line."""

from __future__ import annotations

from kestrel.plans import alerts, archive, mail, prediction, ride_files, rides, streams, text, topics

JOBS = {
    # text lines
    "word_count": text.word_count,
    "tokenize_lines": text.tokenize_lines,
    "top_words": text.top_words,
    "heavy_hitter_words": text.heavy_hitter_words,
    "approx_distinct_words": text.approx_distinct_words,
    "mail_body_word_count": text.mail_body_word_count,
    "streaming_word_count": streams.streaming_word_count,
    "sliding_word_count": streams.sliding_word_count,
    # mail table
    "monthly_mail_counts": mail.monthly_mail_counts,
    "reply_graph": mail.reply_graph,
    "top_sender_per_month": mail.top_sender_per_month,
    "sender_addresses": mail.sender_addresses,
    "mails_without_bots": mail.mails_without_bots,
    "mail_months": mail.mail_months,
    "reply_pairs": mail.reply_pairs,
    "monthly_address_counts": mail.monthly_address_counts,
    "monthly_max_counts": mail.monthly_max_counts,
    "sender_activity_spans": mail.sender_activity_spans,
    "monthly_reply_graph": mail.monthly_reply_graph,
    "reply_degrees": mail.reply_degrees,
    "duplicate_message_ids": mail.duplicate_message_ids,
    "orphan_replies": mail.orphan_replies,
    "mail_thread_roots": mail.mail_thread_roots,
    "thread_sizes": mail.thread_sizes,
    "reply_graph_rank": mail.reply_graph_rank,
    "thread_response_times": mail.thread_response_times,
    "newcomer_retention": mail.newcomer_retention,
    "monthly_key_terms": mail.monthly_key_terms,
    "approx_distinct_senders_per_month": mail.approx_distinct_senders_per_month,
    "streaming_monthly_mail_counts": streams.streaming_monthly_mail_counts,
    # raw archives
    "ingest_mail_archive": archive.ingest_mail_archive,
    "archive_monthly_mail_counts": archive.archive_monthly_mail_counts,
    "archive_reply_graph": archive.archive_reply_graph,
    "archive_top_sender_per_month": archive.archive_top_sender_per_month,
    # rides
    "ingest_ride_files": ride_files.ingest_ride_files,
    "ingest_ride_events": rides.ingest_ride_events,
    "cleanse_rides": rides.cleanse_rides,
    "rides_outside_area": rides.rides_outside_area,
    "ride_event_cells": rides.ride_event_cells,
    "sliding_cell_counts": rides.sliding_cell_counts,
    "popular_places": rides.popular_places,
    "popular_place_records": rides.popular_place_records,
    "publish_popular_places": rides.publish_popular_places,
    "trip_features": rides.trip_features,
    "approx_trip_minutes_quantiles": rides.approx_trip_minutes_quantiles,
    "duplicate_ride_events": rides.duplicate_ride_events,
    "unmatched_ride_events": rides.unmatched_ride_events,
    "hourly_ride_demand": rides.hourly_ride_demand,
    "late_ride_events": rides.late_ride_events,
    "upsert_ride_events": rides.upsert_ride_events,
    "long_ride_alerts": alerts.long_ride_alerts,
    "stream_popular_places_late_output": alerts.stream_popular_places_late_output,
    "driver_shifts": alerts.driver_shifts,
    "trip_flows": rides.trip_flows,
    "cab_waits": rides.cab_waits,
    "watermark_losses": rides.watermark_losses,
    "adaptive_places": rides.adaptive_places,
    "unusual_ride_demand": rides.unusual_ride_demand,
    # travel-time models
    "fading_travel_time_model": prediction.fading_travel_time_model,
    "fit_travel_models": prediction.fit_travel_models,
    "predict_travel_time": prediction.predict_travel_time,
    "predict_travel_time_batch": prediction.predict_travel_time_batch,
    "publish_predictions": prediction.publish_predictions,
    "prediction_accuracy": prediction.prediction_accuracy,
    # topics
    "decode_ride_messages": topics.decode_ride_messages,
    "publish_clean_rides": topics.publish_clean_rides,
    "popular_places_from_topic": topics.popular_places_from_topic,
    "predict_travel_time_from_topic": topics.predict_travel_time_from_topic,
}
