"""Models trained on posts, likes and feed views."""
