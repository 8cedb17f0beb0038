"""Input schemas and the readers that enforce them."""
