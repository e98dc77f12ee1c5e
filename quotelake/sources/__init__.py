"""Inputs and outputs: response bodies, HTTP fetching, JSON folders and lake tables."""
