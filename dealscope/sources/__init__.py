"""Readers that turn stored raw inputs into typed tables: deals-API
responses, listing-page HTML, flattened API extracts, deals CSV lines and the
text of earlier result folders."""
