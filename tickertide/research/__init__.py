"""Analyses built on the monitoring pipeline's tables: data quality, attention, networks and sentiment factors."""
