"""Load jobs: line items from exports, daily cost from API pages, CSV stores."""
