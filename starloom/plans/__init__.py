"""Orchestration of multi-stage and multi-feed pipeline runs."""
