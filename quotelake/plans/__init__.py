"""Named jobs: raw landing, bronze building, and the checks and reports around them."""
