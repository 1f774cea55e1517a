"""Tests for the training-data operators. All texts, chat turns and archives built here are synthetic."""
