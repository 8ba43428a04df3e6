"""Tests for the tradewind library."""
