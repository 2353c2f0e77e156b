"""Readers and writers: raw tables, uploaded CSV files, stored search responses, CSV export, post store."""
