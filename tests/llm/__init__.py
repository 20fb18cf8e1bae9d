"""Tests for the corpus operators. All prose is generated from random syllables."""
