"""HTTP session for posting many small bodies to one analysis endpoint.

For each call, ``requests`` looks up proxies, certificates, ``.netrc`` and the
connection pool again, which takes longer than a short exchange. Here this is
done once for the endpoint; replies, redirects, cookies and errors stay those of
``requests``.
"""

from __future__ import annotations

import requests
from requests.adapters import HTTPAdapter
from urllib3 import connection


class HTTPConnection(connection.HTTPConnection):
    """Connects before it builds a request, so none is built for an endpoint that is down.

    Error messages hold the name of this class, which therefore stays the usual one.
    """

    def request(self, *args, **kwargs):
        if self.sock is None:
            self.connect()
        return super().request(*args, **kwargs)


class _OnePool(HTTPAdapter):
    """Sends all requests to the first one's URL through its connection pool."""

    url = pool = None

    def get_connection_with_tls_context(self, request, *args, **kwargs):
        if self.pool is not None and request.url == self.url:
            return self.pool
        pool = super().get_connection_with_tls_context(request, *args, **kwargs)
        if self.pool is None:
            self.url, self.pool = request.url, pool
            if pool.ConnectionCls is connection.HTTPConnection:  # those for TLS connect first anyway
                pool.ConnectionCls = HTTPConnection
        return pool


class EndpointSession(requests.Session):
    """A session for JSON posts to ``url`` alone."""

    def __init__(self, url: str):
        super().__init__()
        self.headers["Content-Type"] = "application/json"
        self.mount(url, _OnePool())
        self._request = self._settings = None

    def post(self, url: str, data: str, timeout: float) -> requests.Response:
        if self._request is None or self.cookies:  # replies may change the cookies
            self._request = self.prepare_request(requests.Request("POST", url))
        if self._settings is None:
            self._settings = self.merge_environment_settings(self._request.url, {}, None, None, None)
        self._request.body = data.encode()
        self._request.headers["Content-Length"] = str(len(self._request.body))
        return self.send(self._request, timeout=timeout, **self._settings)
