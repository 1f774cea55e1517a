"""Tests for the lapsewatch library."""
