"""Tests of the assayer library."""
