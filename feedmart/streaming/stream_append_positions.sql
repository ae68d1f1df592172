-- Position log after the stream has processed every landed response.
{ingest_position_payloads}
