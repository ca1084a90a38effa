"""Test suite for landledger."""
