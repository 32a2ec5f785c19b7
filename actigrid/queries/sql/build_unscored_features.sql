-- uses: unscored as samples, no_events as effective_events, build_features
SELECT * FROM build_features
