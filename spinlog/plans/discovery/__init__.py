"""Playlist overlap analysis: duplicate playlists, related songs, exposure and music scenes."""
