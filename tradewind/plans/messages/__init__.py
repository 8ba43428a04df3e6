"""Batch jobs over retained messages: backfills, republishing and delivery audits."""
