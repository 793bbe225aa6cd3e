"""Test suite for panelmill."""
