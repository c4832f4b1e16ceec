"""Product analytics derived from browsing behaviour."""
