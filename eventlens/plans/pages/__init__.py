"""Page analytics: request traffic and visitor navigation paths."""
